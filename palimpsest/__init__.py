"""Editable datasets on Spark.

Upstream owns the source rows of an object type; users change objects only
through actions that land in separate edit tables. Every read reconciles the
two: a tombstone hides an object, a non-null edit value wins over the source
value, and objects that exist only as edits are visible. All operators are
plain DataFrame -> DataFrame functions driven by an :class:`ObjectType`.
"""

from palimpsest.spec import ASSIGNMENT, DEPARTMENT, EMPLOYEE, LinkType, ObjectType, Property

__all__ = ["ASSIGNMENT", "DEPARTMENT", "EMPLOYEE", "LinkType", "ObjectType", "Property"]
