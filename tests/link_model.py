"""A one-action-at-a-time model of link actions, in plain Python, for tests."""

from __future__ import annotations

from tests.model import iso_date, strip

OPS = ("create", "edit", "revert", "delete")
PROPS = ("role", "start_date")


def validate(a):
    if a["op"] not in OPS or a["employee_id"] is None or a["project_id"] is None:
        return False, {}
    out = {}
    if a["op"] in ("create", "edit"):
        if a["start_date"] is not None:
            d = iso_date(a["start_date"])
            if d is None:
                return False, {}
            out["start_date"] = d
        if a["role"] is not None:
            r = strip(a["role"])
            if not 1 <= len(r) <= 120:
                return False, {}
            out["role"] = r
        if a["op"] == "edit" and not out:
            return False, {}
    if a["op"] == "revert" and a["property"] not in PROPS:
        return False, {}
    return True, out


def apply(actions, base_pairs, prior, visible_employees, projects):
    """Apply link actions in seq order; ``prior`` maps (employee, project) to edit rows."""
    edits = {k: dict(v) for k, v in prior.items()}
    visible = {pair: not row["is_deleted"] for pair, row in edits.items()}
    for pair in base_pairs:
        visible.setdefault(pair, True)
    outcomes, seen = {}, set()
    for a in sorted(actions, key=lambda r: r["seq"]):
        if a["seq"] in seen:
            continue
        seen.add(a["seq"])
        ok, pay = validate(a)
        if not ok:
            outcomes[a["seq"]] = "invalid"
            continue
        pair = (a["employee_id"], a["project_id"])
        vis = visible.get(pair, False)
        row = edits.get(pair)
        stamp = {"editor": a["editor"], "updated_at": a["ts"]}
        blank = {"employee_id": pair[0], "project_id": pair[1], "role": None, "start_date": None, "is_new": False, "is_deleted": False}
        op = a["op"]
        if op == "create":
            if vis:
                outcomes[a["seq"]] = "conflict"
            elif a["employee_id"] in visible_employees and a["project_id"] in projects:
                edits[pair] = blank | {p: pay.get(p) for p in PROPS} | {"is_new": pair not in base_pairs} | stamp
                visible[pair] = True
                outcomes[a["seq"]] = "ok"
            else:
                outcomes[a["seq"]] = "not_found"
        elif op in ("edit", "delete"):
            if not vis:
                outcomes[a["seq"]] = "not_found"
                continue
            row = row or dict(blank)
            if op == "edit":
                row.update(pay)
            else:
                row["is_deleted"] = True
                visible[pair] = False
            edits[pair] = row | stamp
            outcomes[a["seq"]] = "ok"
        else:
            if row is None:
                outcomes[a["seq"]] = "no_edit"
            else:
                row[a["property"]] = None
                row.update(stamp)
                outcomes[a["seq"]] = "ok"
    return edits, outcomes
