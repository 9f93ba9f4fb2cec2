"""Property tests: functions checked against plain Python on generated inputs, and
query laws on the sample tables."""

from __future__ import annotations

import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stockroom import jobs
from stockroom.functions.codes import product_code
from stockroom.functions.terms import terms
from stockroom.functions.text import split_full_name
from stockroom.operators.stock import offer_totals, stock_in_bins
from stockroom.plans import catalogue
from stockroom.sources.tables import Tables

NAME_CHARS = st.sampled_from(list("abcXYZ жёЁЖ-'.  ") + [" "])
TEXT_CHARS = st.sampled_from(list("Тёплый КАПЮШОН ёлка Ель abc XYZ 0123456789 ,.;:-_!?/\n\t"))


def _base36(n: int) -> str:
    digits = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    out = ""
    while n:
        n, r = divmod(n, 36)
        out = digits[r] + out
    return out or "0"


@settings(max_examples=15, deadline=None)
@given(st.lists(st.text(NAME_CHARS, max_size=12), min_size=1, max_size=40))
def test_name_split_law(spark, names):
    first, last = split_full_name(F.col("fullname"))
    rows = spark.createDataFrame([(n,) for n in names], "fullname string").select("fullname", first, last).collect()
    for full, f, l in rows:
        p = full.find(" ")
        assert (f, l) == ((full[:p], full[p + 1:]) if p >= 0 else ("", full))


@settings(max_examples=10, deadline=None)
@given(st.lists(st.integers(min_value=1, max_value=10**12), min_size=1, max_size=40))
def test_product_code_rule(spark, ids):
    rows = spark.createDataFrame([(i,) for i in ids], "id long").select("id", product_code(F.col("id"))).collect()
    for i, code in rows:
        want = ("A" + str(i) + "BCDEFG")[:7] if i < 1_000_000 else "B" + _base36(i).rjust(8, "0")
        assert code == want


@settings(max_examples=10, deadline=None)
@given(st.lists(st.text(TEXT_CHARS, max_size=40), min_size=1, max_size=30))
def test_terms_match_a_python_split(spark, texts):
    rows = spark.createDataFrame([(s,) for s in texts], "s string").select("s", terms(F.col("s"))).collect()
    for s, got in rows:
        assert got == regex.findall(r"[\p{L}\p{Nd}]+", s.lower())


def test_search_with_city_and_category_equals_the_category_listing(spark, sf001):
    t = Tables(spark, sf001)
    city = jobs.city_name(t, 1)
    listing = catalogue.category_listing(t, city, jobs.GIRLS_CLOTHES, as_of=jobs.CATALOGUE_DAY)
    search = catalogue.product_search(t, city=city, category=jobs.GIRLS_CLOTHES, as_of=jobs.CATALOGUE_DAY)
    assert sorted(map(tuple, listing.collect())) == sorted(map(tuple, search.collect()))


def test_city_units_add_up_to_the_all_bin_units(spark, sf001):
    t = Tables(spark, sf001)
    known = stock_in_bins(t["bin_stock"], t["storage_bin"].select(F.col("id").alias("binid")))
    total = offer_totals(known).agg(F.sum("quantity")).first()[0]
    per_city = jobs.stock_value_by_city(spark, sf001).agg(F.sum("units")).first()[0]
    assert per_city == total


def _insert_sequentially(rows):
    """Apply rows in order, skipping any whose id or email key was inserted before."""
    ids, emails, kept = set(), set(), []
    for seq, (i, email) in enumerate(rows):
        key = email.strip(" ").lower() if email is not None else None
        if i in ids or (key is not None and key in emails):
            continue
        ids.add(i)
        if key is not None:
            emails.add(key)
        kept.append(seq)
    return kept


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.integers(1, 6), st.one_of(st.none(), st.sampled_from(["a", "A ", "b", " B", "c"]))),
                min_size=1, max_size=25))
def test_insert_ignore_equals_sequential_inserts(spark, rows):
    from stockroom.functions.text import email_key
    from stockroom.operators.writes import insert_ignore

    df = spark.createDataFrame([(n, i, e) for n, (i, e) in enumerate(rows)], "n long, id long, email string")
    keys = {"id": F.col("id"), "email": email_key(F.col("email"))}
    got = sorted(r["n"] for r in insert_ignore(None, df, keys, ["n"]).collect())
    assert got == _insert_sequentially(rows)
