"""Extra columns come back as they were, also under names that look like working columns.  All texts are made up for the test."""

from ledgerlane.llm import fingerprints, naming, substrings, wrappers

EXTRA = ("_id", "_key", "_text", "_tag", "_at", "_hash", "_times", "given", "row")


def test_extra_columns_stay(spark):
    rows = [(k, f"text number {k} of some words", *(f"{n}{k}" for n in EXTRA)) for k in range(5)]
    frame = spark.createDataFrame(rows, ["doc_id", "text", *EXTRA])
    for job in (substrings.remove_repeats, naming.drop_copies, fingerprints.drop_near_duplicates):
        found = job(frame).select("doc_id", *EXTRA).collect()
        assert found and all(tuple(r)[1:] == tuple(f"{n}{r.doc_id}" for n in EXTRA) for r in found)


def test_pages_keep_extra_columns_of_any_name(spark):
    names = ["_host", "_root", "_template", "host", "root", "template", "given"]
    frame = spark.createDataFrame([("http://a.example/", "<p>Text</p>", *names)], ["url", "html", *names])
    (row,) = wrappers.extract(frame).collect()
    assert row.text == "Text" and [row[n] for n in names] == names
