from palimpsest.llm.memory import freeing


def resident() -> int:
    with open("/proc/self/statm") as f:
        return int(f.read().split()[1]) * 4096


def test_a_finished_task_leaves_its_memory_to_others():
    kept = []

    def work(batches):
        held = [b"x" * 100_000 for _ in range(3000)]
        kept.append(b"x" * 100_000)  # on top of the heap, so that free() alone returns nothing
        yield from batches
        assert len(held) == 3000

    before = resident()
    assert list(freeing(work)(iter([1, 2]))) == [1, 2]
    assert resident() - before < 100_000_000
    kept.clear()
    list(work(iter([])))
    assert resident() - before > 200_000_000
