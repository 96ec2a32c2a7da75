"""Periodic runs, fill-in-the-middle forms and language identification against plain models.

All texts here are made up for the tests.
"""

import hashlib
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from streamkeel.llm import queries
from streamkeel.llm.fill_in_middle import fill_in_middle
from streamkeel.llm.language_id import language, language_samples
from streamkeel.llm.periodic_runs import periodic_runs, runs
from streamkeel.llm.sampling import hash_fraction

WORD = r"[^\x20\x09-\x0D]+"
UNITS = r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+"
LOOP = "all work and no play "
TEXTS = [
    (1, None), (2, ""), (3, " \n\t "), (4, "one"), (5, LOOP * 6), (6, "before it " + LOOP * 3 + "and after"), (6, LOOP * 6),
    (None, "na " * 30), (8, "a b a b a b a b a b a\x0bb\x0cstop"), (9, "é ß 漢字 🙂 it's  x\r\n" * 4), (10, "say <P> or <S>"), (11, "<M>"),
    (12, "x" * 70000 + " " + "y z " * 5000), (13, "a b " * 12), (14, " ".join(map(str, range(3000))) + " "),
]


def frame(spark, texts=TEXTS):
    rows = [(i, t, "a", "b") for i, t in texts]
    return spark.createDataFrame(rows, "doc_id long, text string, runs string, document string")


def plain_runs(x, min_words=12):
    """Every lag compared word by word; a stretch seen at several lags has the smallest as its period."""
    found = {}
    for lag in range(1, len(x) // 2 + 1):
        equal = [i >= lag and x[i] == x[i - lag] for i in range(len(x))] + [False]
        begin = None
        for i, same in enumerate(equal):
            if same and begin is None:
                begin = i
            elif not same and begin is not None:
                if i - begin >= lag and i - begin + lag >= min_words:
                    found.setdefault((begin - lag, i - begin + lag), lag)
                begin = None
    return sorted((start, length, lag) for (start, length), lag in found.items())


@settings(max_examples=400, deadline=None)
@given(st.lists(st.tuples(st.lists(st.integers(0, 2), min_size=1, max_size=24), st.integers(1, 5)), max_size=5), st.integers(11, 30))
def test_runs_of_repeated_parts(parts, min_words):
    x = [word for part, times in parts for word in part * times]
    assert sorted(runs(np.array([*x, -1]), min_words)) == plain_runs(x, min_words)


def test_a_very_long_loop_takes_no_longer_than_its_text():
    found = runs(np.array([0] * 300_000 + [1, 2, 3] * 100_000 + [9]))
    assert found == [(0, 300_000, 1), (300_000, 300_000, 3)]


def test_documents_keep_one_period_of_each_run(spark):
    found = sorted(map(tuple, periodic_runs(frame(spark)).collect()), key=str)
    expected = []
    for doc_id, text in TEXTS:
        words = re.findall(WORD, text or "")
        listed = plain_runs(words) if len(words) < 3000 else [(1, 10000, 2)] if doc_id == 12 else []
        gone = {i for start, length, period in listed for i in range(start + period, start + length)}
        expected.append((doc_id, sorted(listed, key=lambda r: (r[0], r[2])), " ".join(w for i, w in enumerate(words) if i not in gone)))
    assert [(i, [tuple(r) for r in of], text) for i, of, text in found] == sorted(expected, key=str)
    with pytest.raises(ValueError):
        periodic_runs(frame(spark), min_words=5)


def test_run_report_names_the_longest_run_and_digests_all(spark):
    text = "a " * 13 + "b c " * 9 + "x " + "d e f " * 6
    row = queries.run_report(frame(spark, [(7, text), (8, "no run")])).orderBy("doc_id").collect()
    lines = "0,13,1\n13,18,2\n32,18,3\n"
    assert tuple(row[0])[:7] == (7, 3, 13, 18, 2, 9000, hashlib.sha256(lines.encode()).hexdigest())
    assert row[0].collapsed_sha256 == hashlib.sha256(b"a b c x d e f").hexdigest()
    empty = hashlib.sha256(b"").hexdigest()
    assert tuple(row[1]) == (8, 0, None, None, None, None, empty, hashlib.sha256(b"no run").hexdigest())


def plain_form(doc_id, text, percent):
    units = re.findall(UNITS, text)
    digest = hashlib.sha256(f"42:{'null' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= percent:
        return doc_id, len(units), "plain", None, None, text
    if h[3] % 100 < 80:
        return doc_id, len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return doc_id, len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("piece_units", [1, 7, 4096])
def test_forms_and_their_restored_texts(spark, piece_units):
    texts = TEXTS if piece_units > 1 else [t for t in TEXTS if len(t[1] or "") < 3000]
    texts = texts + [(20 + i, f"a line {i}\n of  text <P or M> " * 3) for i in range(60)]
    found = fill_in_middle(frame(spark, texts), percent=90, piece_units=piece_units).collect()
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    expected = [(*(form := plain_form(i, t or "", 90))[:5], sha(form[5]), sha(t or ""), form[5]) for i, t in texts]
    assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)
    assert {r.form for r in found} == {"plain", "spm", "psm"}
    short = fill_in_middle(frame(spark, texts), percent=90, piece_units=piece_units, with_text=False).collect()
    assert sorted(map(tuple, short), key=str) == sorted((e[:7] for e in expected), key=str)


ENDINGS = {"ka": ("ung", "keit", "lich", "en"), "li": ("ment", "eux", "aient", "ique"), "mo": ("ness", "ing", "tion", "ed")}


def sentence(lang: str, seed: int, n: int) -> str:
    pick = random.Random(f"{lang}{seed}")
    return " ".join(pick.choice("bdfgklmnprst") + pick.choice("aeiou") + pick.choice(ENDINGS[lang]) for _ in range(n)) + "."


def test_languages_of_unseen_texts(spark):
    known = [(i, sentence(lang, i, 120), lang) for lang in ENDINGS for i in range(40)]
    known += [(900, None, "ka"), (901, "1234 !", "li"), (902, sentence("mo", 1, 50), None), (903, "rare", "xx")] + known[:30]
    samples = language_samples(spark.createDataFrame(known, "doc_id long, text string, lang string"), size=8000)
    assert set(samples) == {*ENDINGS, "xx"} and max(map(len, samples.values())) <= 8000
    unseen = [(i, sentence(lang, 1000 + i, 1 + 20 * (i % 9 + 1)).upper() if i % 2 else sentence(lang, 1000 + i, 4000), lang) for lang in ENDINGS for i in range(30)]
    docs = spark.createDataFrame(unseen, "doc_id long, text string, lang string")
    told = docs.select("lang", language(samples, docs.text).alias("found")).collect()
    assert sum(r.lang == r.found.lang for r in told) >= 0.97 * len(told)
    assert all(0 <= r.found.score <= 1 for r in told)


def test_texts_without_letters_and_without_samples(spark):
    docs = spark.createDataFrame([(None,), ("",), ("12 + 3 = ?\n",), ("a",)], "text string")
    told = [tuple(r.found) for r in docs.select(language({"q": b"", "p": b"a b c d e f g h"}, docs.text).alias("found")).collect()]
    assert told[:3] == [("und", 0.0, False)] * 3
    assert told[3] == ("q", 0.0, False)  # a tie goes to the first language, and is not sure
    assert language_samples(docs.selectExpr("text", "cast(null as string) as lang")) == {}
    assert [r[0].lang for r in docs.select(language({}, docs.text)).collect()] == ["und"] * 4
    assert docs.where("false").select(language({"q": b"abc def ghi jkl"}, docs.text)).collect() == []
    sure = docs.select(language({"q": b"x y z", "p": b"y x z"}, docs.text, min_margin=0.5).alias("f")).collect()
    assert not any(r.f.sure for r in sure)


def test_document_languages_learns_nothing_from_the_held_out_third(spark, scratch_dir):
    rows = [(i, sentence("ka" if i % 2 else "li", i, 60), "ka" if i % 2 else "li") for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    wrong = docs.withColumn("lang", queries.F.when(queries.is_held_out(docs.doc_id), "wrong").otherwise(docs.lang))
    wrong.write.parquet(f"{scratch_dir}/documents.parquet")
    found = queries.document_languages(spark, scratch_dir).collect()
    assert {r.lang_pred for r in found} == {"ka", "li"} and sum(r.held_out for r in found) > 60
    assert sum(r.lang_pred == ("ka" if r.doc_id % 2 else "li") for r in found) >= 290


def test_a_share_of_very_many_rows_is_still_found(spark):
    ids = spark.range(1_000_000)
    found = ids.where(hash_fraction("id") < 1e-4).count()
    assert 50 <= found <= 160
    # 10,000 of 10^12 rows: of a million rows whose fraction lies below 10^-4 of the range, a ten-thousandth is below 10^-8
    least, most = ids.agg(queries.F.min(hash_fraction("id")), queries.F.max(hash_fraction("id"))).first()
    assert 0 < least < 1e-5 and 1 - 1e-5 < most < 1
    assert ids.where(hash_fraction("id") <= least).count() == 1
