"""Object type specifications.

An :class:`ObjectType` names the key columns, the typed stored properties and
their class (``source``: owned by upstream, ``editable``: changeable by
actions), computed properties as Spark SQL expressions over resolved values,
and the namespace prefix of keys minted for created objects. Every operator
derives its schemas and column lists from the spec, so a second object type
needs no new code.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

_TYPES = {
    "string": T.StringType(),
    "date": T.DateType(),
    "timestamp": T.TimestampType(),
    "boolean": T.BooleanType(),
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "double": T.DoubleType(),
    "decimal(12,2)": T.DecimalType(12, 2),
}

# Control columns of a live edit table and of its durable copy.
LIVE_CONTROL = (("is_new", "boolean"), ("is_deleted", "boolean"), ("editor", "string"), ("updated_at", "timestamp"))
DURABLE_CONTROL = (
    ("is_new", "boolean"),
    ("is_deleted", "boolean"),
    ("editor", "string"),
    ("src_updated_at", "timestamp"),
    ("synced_at", "timestamp"),
)
LINEAGE = (("_etl_run_id", "string"), ("_etl_ts", "timestamp"))


def spark_type(name: str) -> T.DataType:
    """The Spark type of a property type name."""
    if name not in _TYPES:
        raise ValueError(f"unknown property type {name!r}")
    return _TYPES[name]


@dataclass(frozen=True)
class Property:
    """A typed property, and what an action's payload may give for it.

    A create must give ``required`` properties and takes ``default`` for one
    it leaves out. Text is one of ``choices`` if there are any, else it has 1
    to ``max_length`` characters after trimming (any number if that is None).
    Other types accept what :mod:`palimpsest.operators.payload` reads for them.
    """

    name: str
    dtype: str
    kind: str = "source"  # "source" or "editable"
    policy: str = "edit_wins"  # "edit_wins" or "source_wins"
    required: bool = False
    choices: tuple[str, ...] = ()
    default: str | None = None
    max_length: int | None = 120

    def __post_init__(self):
        spark_type(self.dtype)
        if self.choices and self.dtype != "string":
            raise ValueError(f"{self.name}: only text can have choices")
        if self.default is not None and self.choices and self.default not in self.choices:
            raise ValueError(f"{self.name}: the default is not among the choices")
        if self.kind not in ("source", "editable"):
            raise ValueError(f"unknown property class {self.kind!r}")
        if self.policy not in ("edit_wins", "source_wins"):
            raise ValueError(f"unknown precedence policy {self.policy!r}")


@dataclass(frozen=True)
class ObjectType:
    """A keyed object type.

    ``properties`` are in stored column order; ``editable_order`` fixes the
    order of the per-property provenance columns. ``computed`` maps a column
    name to a Spark SQL expression over the resolved stored properties.
    """

    name: str
    keys: tuple[str, ...]
    properties: tuple[Property, ...]
    computed: tuple[tuple[str, str], ...] = ()
    key_prefix: str = "app-"
    editable_order: tuple[str, ...] = field(default=())
    key_dtype: str = "string"

    def __post_init__(self):
        if not self.keys:
            raise ValueError("an object type needs at least one key column")
        names = [p.name for p in self.properties]
        if len(set(names)) != len(names) or set(names) & set(self.keys):
            raise ValueError("property names must be unique and distinct from keys")
        known = set(names) | set(self.keys)
        for col, sql in self.computed:
            if not sql or not sql.strip():
                raise ValueError(f"computed property {col!r} has no expression")
            if col in known:
                raise ValueError(f"computed property {col!r} shadows a stored column")
        if not self.editable_order:
            object.__setattr__(self, "editable_order", tuple(p.name for p in self.properties if p.kind == "editable"))
        elif set(self.editable_order) != {p.name for p in self.properties if p.kind == "editable"}:
            raise ValueError("editable_order must list exactly the editable properties")

    # column lists -------------------------------------------------------
    @property
    def stored(self) -> list[str]:
        return [p.name for p in self.properties]

    @property
    def editable(self) -> list[str]:
        return list(self.editable_order)

    def prop(self, name: str) -> Property:
        for p in self.properties:
            if p.name == name:
                return p
        raise KeyError(name)

    # schemas ------------------------------------------------------------
    def _fields(self, extra, nullable_keys=False):
        fields = [T.StructField(k, spark_type(self.key_dtype), nullable_keys) for k in self.keys]
        fields += [T.StructField(p.name, spark_type(p.dtype), True) for p in self.properties]
        fields += [T.StructField(n, spark_type(t), True) for n, t in extra]
        return T.StructType(fields)

    def source_schema(self) -> T.StructType:
        return self._fields(LINEAGE)

    def live_schema(self) -> T.StructType:
        schema = self._fields(LIVE_CONTROL)
        for f in schema.fields:
            if f.name in ("is_new", "is_deleted", "updated_at"):
                f.nullable = False
        return schema

    def durable_schema(self) -> T.StructType:
        schema = self._fields(DURABLE_CONTROL)
        for f in schema.fields:
            if f.name in ("is_new", "is_deleted", "synced_at"):
                f.nullable = False
        return schema

    def view_columns(self, computed: bool = True) -> list[str]:
        cols = list(self.keys) + self.stored
        if computed:
            cols += [c for c, _ in self.computed]
        return cols

    def check_expressions(self, spark) -> None:
        """Reject computed expressions that name unknown columns or do not analyse."""
        empty = spark.createDataFrame([], self._fields(()))
        from pyspark.sql import functions as F

        for col, sql in self.computed:
            try:
                empty.select(F.expr(sql).alias(col)).schema
            except Exception as exc:  # analysis errors carry the reason
                raise ValueError(f"computed property {col!r}: {exc}") from exc


@dataclass(frozen=True)
class LinkType:
    """A many-to-many link: an object type keyed by a pair of foreign keys."""

    name: str
    left_key: str
    right_key: str
    properties: tuple[Property, ...]

    @property
    def keys(self) -> list[str]:
        return [self.left_key, self.right_key]

    @property
    def stored(self) -> list[str]:
        return [p.name for p in self.properties]

    def live_schema(self) -> T.StructType:
        fields = [T.StructField(k, T.StringType(), False) for k in self.keys]
        fields += [T.StructField(p.name, spark_type(p.dtype), True) for p in self.properties]
        fields += [T.StructField(n, spark_type(t), n not in ("is_new", "is_deleted", "updated_at")) for n, t in LIVE_CONTROL]
        return T.StructType(fields)


# Statuses an employee action may set.
EMPLOYEE_STATUSES = ("active", "on_leave", "terminated")

EMPLOYEE = ObjectType(
    name="employee",
    keys=("employee_id",),
    properties=(
        Property("first_name", "string", policy="source_wins", required=True),
        Property("department", "string", policy="source_wins", required=True),
        Property("department_id", "string", "editable", max_length=None),
        Property("hire_date", "date", policy="source_wins", required=True),
        Property("salary", "decimal(12,2)", "editable"),
        Property("status", "string", "editable", choices=EMPLOYEE_STATUSES, default="active"),
    ),
    computed=(("is_high_risk", "salary > 200000.00"),),
    editable_order=("salary", "status", "department_id"),
)

DEPARTMENT = ObjectType(
    name="department",
    keys=("department_id",),
    properties=(
        Property("department_name", "string", "editable", required=True),
        Property("cost_center", "string", "editable"),
    ),
)

PROJECT = ObjectType(
    name="project",
    keys=("project_id",),
    properties=(
        Property("project_name", "string", "editable", required=True),
        Property("start_date", "date", "editable"),
    ),
)

ASSIGNMENT = LinkType(
    name="assignment",
    left_key="employee_id",
    right_key="project_id",
    properties=(Property("role", "string", "editable"), Property("start_date", "date", "editable")),
)
