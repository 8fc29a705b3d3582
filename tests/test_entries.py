import datetime as dt

from nomina.operators import entries

FIELDS = ("name", "name_type", "country_code", "gender_code", "year", "count", "notes")


def _valid(c):
    if c["op"] not in ("create", "update"):
        return True
    name = c["name"]
    if name is None or name == "" or len(name) > 100:
        return False
    if c["name_type"] is not None and c["name_type"] not in ("forename", "surname"):
        return False
    if c["gender_code"] is not None and c["gender_code"] not in ("M", "F"):
        return False
    if c["year"] is not None and not 1800 <= c["year"] <= 2100:
        return False
    return c["count"] is None or c["count"] >= 0


def _as_entry(c):
    out = {k: c[k] for k in FIELDS}
    if c["op"] == "create":
        out["name_type"] = out["name_type"] or "forename"
    out["year"] = dt.date(c["year"], 1, 1) if c["year"] is not None else None
    return out


def brute_force(snapshot_rows, change_rows):
    """Apply changes one at a time in (changed_at, change_id) order; created entries keyed by change_id."""
    state = {r["id"]: {k: r[k] for k in FIELDS} for r in snapshot_rows}
    created = {}
    seen = {}
    for c in change_rows:
        seen.setdefault(c["change_id"], c)
    for c in sorted(seen.values(), key=lambda c: (c["changed_at"], c["change_id"])):
        if not _valid(c):
            continue
        if c["op"] == "create":
            created[c["change_id"]] = _as_entry(c)
        elif c["entry_id"] in state:
            if c["op"] == "update":
                state[c["entry_id"]] = _as_entry(c)
            else:
                del state[c["entry_id"]]
    return state, created


def test_apply_entry_changes_matches_one_at_a_time(spark, small_dir):
    snap = spark.read.parquet(f"{small_dir}/user_entries.parquet")
    changes = spark.read.parquet(f"{small_dir}/entry_changes.parquet")
    got, _ = entries.apply_entry_changes(snap, changes)
    expect_state, expect_created = brute_force([r.asDict() for r in snap.collect()], [r.asDict() for r in changes.collect()])
    rows = [r.asDict() for r in got.collect()]
    known = {r["id"]: {k: r[k] for k in FIELDS} for r in rows if r["id"] in expect_state}
    assert known == expect_state
    new = sorted((tuple(r[k] for k in FIELDS) for r in rows if r["id"] not in expect_state), key=repr)
    assert new == sorted((tuple(e[k] for k in FIELDS) for e in expect_created.values()), key=repr)
    assert len({r["id"] for r in rows}) == len(rows)


def test_validation_rules_in_order(spark):
    # Requests made up for the test.
    rows = [
        (1, "create", None, "", None, None, None, None, None, None),
        (2, "create", None, "x" * 101, None, None, None, None, None, None),
        (3, "update", 5, "Ann", "nickname", None, "X", None, None, None),
        (4, "update", 5, "Ann", "forename", None, "f", None, None, None),
        (5, "create", None, "Ann", None, "FR", "F", 1799, None, None),
        (6, "create", None, "Ann", None, None, None, 2000, -1, None),
        (7, "create", None, "Ann", None, None, None, None, None, None),
        (8, "delete", 5, None, None, None, None, None, None, None),
    ]
    df = spark.createDataFrame(rows, "change_id long, op string, entry_id long, name string, name_type string, "
                                     "country_code string, gender_code string, year int, count long, notes string")
    got = {r.change_id: r.reason for r in entries.validate_user_entries(df).collect()}
    assert got == {1: "name_missing", 2: "name_too_long", 3: "name_type_invalid", 4: "gender_invalid",
                   5: "year_out_of_range", 6: "count_negative", 7: None}
