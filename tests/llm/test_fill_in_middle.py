"""Fill-in-the-middle texts, against a plain version and as exact round trips. All texts are made up for the tests."""

import hashlib
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from closequarters.llm.fill_in_middle import UnitIndex, fill_in_middle, restored

TEXTS = ["", None, "x", "one two, three", "<P> was here", "a<S>", "é ünï 日本 😀😀 ok", "word " * 5000, "z" * 20_000, " \n\t", "<", "<P", "S><M"]


@settings(max_examples=200, deadline=None)
@given(st.text("aZ 1é😀"), st.integers(1, 9))
def test_every_unit_is_found(text, block):
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    index = UnitIndex(text, block)
    assert index.total == len(units)
    assert [index.offset(k) for k in range(len(units) + 1)] == [len("".join(units[:k])) for k in range(len(units) + 1)]


def plain_version(doc_id, text):
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    first, second, plain, order = (int(digest[i : i + 8], 16) for i in (0, 8, 16, 24))
    low, high = sorted((first % (len(units) + 1), second % (len(units) + 1)))
    prefix, middle, suffix = ("".join(part) for part in (units[:low], units[low:high], units[high:]))
    if not text or re.search("<[PSM]>", text) or plain % 100 >= 90:
        return len(units), "plain", text, None, None
    if order % 100 < 20:
        return len(units), "spm", f"<S>{suffix}<P>{prefix}<M>{middle}", len(prefix), len(middle)
    return len(units), "psm", f"<P>{prefix}<S>{suffix}<M>{middle}", len(prefix), len(middle)


def test_documents_come_back_whole(spark):
    rows = [(i if i % 50 else None, TEXTS[i % len(TEXTS)], "mine") for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string")
    filled = fill_in_middle(docs)
    got = filled.withColumn("back", restored(F.col("filled.output"), F.col("filled.form"))).collect()
    assert filled.columns == [*docs.columns, "filled"] and {r.filled.form for r in got} == {"psm", "spm", "plain"}
    assert all(tuple(r.filled) == plain_version(r.doc_id, r.text or "") and r.back == (r.text or "") for r in got)
    assert fill_in_middle(docs.limit(0)).count() == 0
