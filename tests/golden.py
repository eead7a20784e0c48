"""A small hand-built registry and feed, with results worked out by hand.

All rows are made up for the tests. The cases: clean IDs, IDs that sort as text
('10' before '9'), a mixed-case ID with two feed spellings, an ID on two objects,
an object with two IDs, a repeated link, an ID listed twice in the feed, links
of another object type and namespace, an ID without digits, an object sharing a
NULL-ID row, old target rows (one of another type with the largest key), and
invalid feed lines (empty, tab, carriage return) that staging sets aside.
"""

import datetime

import pandas as pd

SOURCE, TARGET, OTHER_NS = 10, 20, 30
MARKER, OTHER_TYPE = 1, 2
LOAD_USER, CURATOR = 100, 101

REGISTRY_LINKS = [
    (1, "9", SOURCE, 501, MARKER),
    (2, "10", SOURCE, 502, MARKER),
    (3, "Gm007", SOURCE, 503, MARKER),
    (4, "200", SOURCE, 504, MARKER),
    (5, "200", SOURCE, 505, MARKER),
    (6, "300", SOURCE, 506, MARKER),
    (7, "301", SOURCE, 506, MARKER),
    (8, "400", SOURCE, 507, MARKER),
    (9, "400", SOURCE, 507, MARKER),
    (10, "500", SOURCE, 508, MARKER),
    (11, "600", SOURCE, 509, OTHER_TYPE),
    (12, "700", OTHER_NS, 510, MARKER),
    (13, "ABC", SOURCE, 511, MARKER),
    (14, "800", SOURCE, 512, MARKER),
    (15, None, SOURCE, 512, MARKER),
    (16, "900", SOURCE, 513, MARKER),
    (40, "9", TARGET, 501, MARKER),
    (50, "999", TARGET, 599, OTHER_TYPE),
]

FEED = [
    "9", "10", "gm007", "GM007", "200", "300", "400", "500", "500",
    "600", "700", "ABC", "800", "999", "999", "LONG-IDENTIFIER-0001",
    "", "12\t3", "45\r",
]

RULE1 = ["600", "700", "999", "999", "LONG-IDENTIFIER-0001"]
RULE2 = ["200", "400", "500"]
RULE3 = ["300", "400", "800"]
MULTI_ID_OBJECTS = [506, 507, 512]

BULK_LINES = [
    "51\t10\t\t10\t20\t502\t1\t1\t1\t100\t100\t2026-04-01\t2026-04-01",
    "52\t9\t\t9\t20\t501\t1\t1\t1\t100\t100\t2026-04-01\t2026-04-01",
    "53\tABC\tABC\t\t20\t511\t1\t1\t1\t100\t100\t2026-04-01\t2026-04-01",
    "54\tGM007\tGM\t7\t20\t503\t1\t1\t1\t100\t100\t2026-04-01\t2026-04-01",
    "55\tgm007\tgm\t7\t20\t503\t1\t1\t1\t100\t100\t2026-04-01\t2026-04-01",
]


def _split(acc_id):
    if acc_id is None:
        return None, None
    i = len(acc_id)
    while i > 0 and acc_id[i - 1] in "0123456789":
        i -= 1
    digits = acc_id[i:]
    return acc_id[:i], (int(digits) if digits else None)


def write_tables(folder, links=REGISTRY_LINKS, feed=FEED, lookups=None):
    """Write the golden tables as Parquet files named like the input tables."""
    day = datetime.date(2020, 1, 1)
    rows = []
    for key, acc_id, ns, obj, typ in links:
        prefix, number = _split(acc_id)
        rows.append((key, acc_id, prefix, number, ns, obj, typ, 0, 1, CURATOR, CURATOR, day, day))
    reg = pd.DataFrame(
        rows,
        columns=[
            "accession_key", "acc_id", "prefix_part", "numeric_part", "namespace_key", "object_key",
            "object_type_key", "is_private", "is_preferred", "created_by_key", "modified_by_key",
            "creation_date", "modification_date",
        ],
    ).astype({"accession_key": "int64", "acc_id": "string", "prefix_part": "string",
              "numeric_part": "Int64", "namespace_key": "int32",
              "object_key": "int64", "object_type_key": "int32", "is_private": "int32",
              "is_preferred": "int32", "created_by_key": "int32", "modified_by_key": "int32"})
    reg.to_parquet(f"{folder}/accession.parquet", index=False)
    lookups = lookups or {
        "logical_db": [(SOURCE, "Entrez Gene"), (TARGET, "GEO"), (OTHER_NS, "Other")],
        "object_type": [(MARKER, "Marker"), (OTHER_TYPE, "Other")],
        "load_user": [(LOAD_USER, "profile link load"), (CURATOR, "Curator")],
    }
    pd.DataFrame(
        [(k, n, None) for k, n in lookups["logical_db"]], columns=["namespace_key", "name", "description"]
    ).astype({"namespace_key": "int32", "name": "string", "description": "string"}).to_parquet(f"{folder}/logical_db.parquet", index=False)
    pd.DataFrame(
        [(k, n, None) for k, n in lookups["object_type"]], columns=["object_type_key", "name", "table_name"]
    ).astype({"object_type_key": "int32", "name": "string", "table_name": "string"}).to_parquet(f"{folder}/object_type.parquet", index=False)
    pd.DataFrame(
        [(k, f"user{k}", n, True) for k, n in lookups["load_user"]], columns=["user_key", "login", "name", "is_active"]
    ).astype({"user_key": "int32"}).to_parquet(f"{folder}/load_user.parquet", index=False)
    start = pd.Timestamp("2026-03-02", tz="UTC")
    pd.DataFrame(
        [(e, i + 1, start + pd.Timedelta(minutes=5 * i)) for i, e in enumerate(feed)],
        columns=["ext_id", "line_no", "fetched_at"],
    ).astype({"line_no": "int64", "ext_id": "string"}).to_parquet(
        f"{folder}/id_feed.parquet", index=False, coerce_timestamps="us", allow_truncated_timestamps=True
    )
    return folder
