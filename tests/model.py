"""A one-action-at-a-time model of the action rules, in plain Python.

It shares no code with the library: validation is redone with the standard
library, and actions are applied in a loop over a dictionary of edit rows.
Tests compare the Spark operators with it.
"""

from __future__ import annotations

import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

EDITABLE = ("salary", "status", "department_id")
STORED = ("first_name", "department", "department_id", "hire_date", "salary", "status")
STATUSES = ("active", "on_leave", "terminated")
NUM = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")


def strip(s):
    return re.sub(r"^[ \t\n\r\x0b\f]+|[ \t\n\r\x0b\f]+$", "", s)


def text_ok(s):
    return s is not None and 1 <= len(strip(s)) <= 120


def money(s):
    t = strip(s)
    if not NUM.fullmatch(t):
        return None
    try:
        v = Decimal(t)
    except InvalidOperation:
        return None
    if v < 0 or v > Decimal("9999999999.99"):
        return None
    return v.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


def iso_date(s):
    if s is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", s):
        return None
    try:
        return dt.date(int(s[:4]), int(s[5:7]), int(s[8:10]))
    except ValueError:
        return None


def validate(a):
    """(valid, normalised payload dict) for one action row (a dict)."""
    op, key = a["op"], a["employee_id"]
    if op not in ("create", "edit", "revert", "delete"):
        return False, {}
    if op != "create" and key is None:
        return False, {}
    if op == "create" and key is not None and not key.startswith("app-"):
        return False, {}
    out = {}
    if op == "create":
        if not text_ok(a["first_name"]) or not text_ok(a["department"]):
            return False, {}
        d = iso_date(a["hire_date"])
        if d is None:
            return False, {}
        out.update(first_name=strip(a["first_name"]), department=strip(a["department"]), hire_date=d)
    if op in ("create", "edit"):
        if a["salary"] is not None:
            m = money(a["salary"])
            if m is None:
                return False, {}
            out["salary"] = m
        if a["status"] is not None:
            if a["status"] not in STATUSES:
                return False, {}
            out["status"] = a["status"]
        if a["department_id"] is not None:
            if strip(a["department_id"]) == "":
                return False, {}
            out["department_id"] = strip(a["department_id"])
        if op == "edit" and not any(a[p] is not None for p in EDITABLE):
            return False, {}
        if op == "create":
            out.setdefault("status", "active")
    if op == "revert" and a["property"] not in EDITABLE:
        return False, {}
    return True, out


def apply(actions, source_keys, prior, validate=validate, key_name="employee_id", stored=STORED, editable=EDITABLE):
    """Apply action dicts in seq order to ``prior`` ({key: row dict}).

    ``validate`` and the names are those of employees unless another object
    type's are given. Returns (edits dict, {seq: outcome}).
    """
    edits = {k: dict(v) for k, v in prior.items()}
    created = set()
    outcomes = {}
    seen = set()
    for a in sorted(actions, key=lambda r: r["seq"]):
        if a["seq"] in seen:
            continue
        seen.add(a["seq"])
        ok, pay = validate(a)
        if not ok:
            outcomes[a["seq"]] = "invalid"
            continue
        op = a["op"]
        key = a[key_name] if not (op == "create" and a[key_name] is None) else f"app-{a['seq']}"
        row = edits.get(key)
        born = key in source_keys or row is not None or key in created
        stamp = {"editor": a["editor"], "updated_at": a["ts"]}
        if op == "create":
            if born:
                outcomes[a["seq"]] = "conflict"
                continue
            created.add(key)
            edits[key] = {key_name: key} | {p: pay.get(p) for p in stored} | {"is_new": True, "is_deleted": False} | stamp
            outcomes[a["seq"]] = "ok"
        elif op in ("edit", "delete"):
            if not born or (row is not None and row["is_deleted"]):
                outcomes[a["seq"]] = "not_found"
                continue
            row = row or ({key_name: key} | {p: None for p in stored} | {"is_new": False, "is_deleted": False})
            if op == "edit":
                row.update({p: v for p, v in pay.items() if p in editable})
            else:
                row["is_deleted"] = True
            row.update(stamp)
            edits[key] = row
            outcomes[a["seq"]] = "ok"
        else:
            if row is None:
                outcomes[a["seq"]] = "no_edit"
            elif row["is_new"]:
                outcomes[a["seq"]] = "no_source"
            else:
                row[a["property"]] = None
                row.update(stamp)
                outcomes[a["seq"]] = "ok"
    return edits, outcomes
