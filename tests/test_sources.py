"""CSV loading by position with padded values, quoted commas and ids from line order."""

from __future__ import annotations

import os

from stockroom.sources.tables import load_csv, load_csv_numbered


def test_csv_load_keeps_text_and_casts_padded_numbers(spark, scratch):
    path = os.path.join(scratch, "category.csv")
    # Made-up seed file in file order fullname, id, parentid, name; no final newline.
    with open(path, "w", encoding="utf-8") as f:
        f.write('fullname,id,parentid,name\n"Одежда, обувь",1,0,Одежда\nОдежда > Куртки, 2 ,1, Куртки ')
    df = load_csv(spark, path, "category_tree", ["fullname", "id", "parentid", "name"])
    rows = sorted(tuple(r) for r in df.collect())
    assert rows == [(1, 0, "Одежда", "Одежда, обувь"), (2, 1, " Куртки ", "Одежда > Куртки")]


def test_csv_numbered_ids_follow_line_order(spark, scratch):
    path = os.path.join(scratch, "maker.csv")
    names = [f"Vendor {i:03d}" for i in range(250, 0, -1)]
    with open(path, "w", encoding="utf-8") as f:
        f.write("name\n" + "\n".join(names) + "\n")
    df = load_csv_numbered(spark, path, "maker", ["name"])
    got = sorted((r["id"], r["name"]) for r in df.collect())
    assert got == [(i + 1, n) for i, n in enumerate(names)]
