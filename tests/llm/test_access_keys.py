"""Access keys are found by format, and their surroundings lead to others. All keys are made up."""

from __future__ import annotations

import hashlib

from activity_segments.llm.personal_data import personal_data


def test_keys_teach_the_words_before_them(spark):
    keys = [hashlib.sha1(str(i).encode()).hexdigest() for i in range(12)]
    texts = [f'alpha beta token = "{key}" gamma' for key in keys]
    texts += ['delta token = "Zq-8817-xk" epsilon', "sha1sum " + keys[0], "year = 2024 and room 1234", f"id={keys[1]}###", None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r for r in personal_data(docs).collect()}
    spans = lambda at, kind: [texts[at][m["start"] : m["end"]] for m in found[at][kind]]
    assert [spans(i, "key") for i in range(12)] == [[key] for key in keys]
    assert [spans(i, "other") for i in range(12)] == [[]] * 12
    assert [v.strip('"') for v in spans(12, "other")] == ["Zq-8817-xk"]
    assert [found[13][kind] for kind in ("key", "other")] == [[], []]  # a checksum that no name is given to
    assert spans(14, "other") == [] and spans(15, "key") == [keys[1]]
    assert all(found[at][kind] == [] for at in (16, 17) for kind in ("email", "key", "other"))
