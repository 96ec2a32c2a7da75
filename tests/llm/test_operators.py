"""The corpus operators against plain models, on small rows that include nulls, empty and long texts, ties and repeats.

All texts, urls and labels here are made up for the tests.
"""

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from streamkeel.llm import bpe, decontaminate, line_dedup, quality, repeats, simhash, token_files, topk, url_filter, warc
from streamkeel.llm.components import connected_components

WORDS = [a + b for a in ("ka", "lo", "mi", "ne", "ru", "so", "ta", "vu") for b in ("ban", "dir", "fel", "gos", "hum", "jat", "pir")]


def prose(seed: int, n: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) for _ in range(n))


def documents(spark, texts, **extra):
    rows = [(i, t, *extra.values()) for i, t in texts]
    return spark.createDataFrame(rows, "doc_id long, text string" + "".join(f", `{c}` string" for c in extra))


ODD = [(1, None), (2, ""), (3, " \n\t "), (4, "one"), (5, prose(5, 60)), (6, prose(5, 60)), (7, "é ß 漢字 🙂 it's  x\r\n"),
       (8, prose(8, 9000)), (9, prose(5, 59) + " other"), (None, prose(10, 30)), (11, "a" * 5000)]


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (3, 2), (None, 1)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long"))
    assert dict(found.collect()) == {i: 1 for i in range(2, 41)} | {i: 100 for i in range(101, 160)}


def test_simhash_groups_equal_brute_force(spark):
    import xxhash

    def model(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64(s.encode(), 42).intdigest() for s in shingles]
        return sum((2 * sum(h >> b & 1 for h in hashes) > len(hashes)) << b for b in range(64))

    texts = ODD + [(20 + i, prose(77, 400 + i)) for i in range(12)] + [(5, prose(5, 60))]
    found = simhash.near_duplicates(documents(spark, texts, id="x", fingerprint="y")).collect()
    prints = [(i, model(t)) for i, t in texts]
    group = {p: {p} for _, p in prints}
    for p in list(group):
        for q in list(group):
            if (p ^ q).bit_count() <= 4 and group[p] is not group[q]:
                merged = group[p] | group[q]
                group.update(dict.fromkeys(merged, merged))
    smallest = lambda p: min(i for i, q in prints if q in group[p] and i is not None) if any(
        q in group[p] and i is not None for i, q in prints) else None
    key = lambda r: tuple((v is not None, v or 0) for v in r)
    assert sorted(((r.doc_id, r.fingerprint % 2**64, r.component_id) for r in found), key=key) == sorted(
        ((i, p, smallest(p)) for i, p in prints), key=key)


def test_small_tiles_lose_no_link(spark):
    values = [random.Random(3).getrandbits(62)]
    for i in range(300):  # a chain, each two bits from the last
        values.append(values[-1] ^ (1 << i % 61) ^ (1 << (i * 7 + 3) % 61))
    prints = spark.createDataFrame([(v,) for v in set(values)], "fingerprint long")
    links = simhash.near_links(prints, max_bits=2, tile_rows=20)
    assert connected_components(links).count() == len(set(values)) - 1


def test_host_path_and_longest_rule(spark):
    cases = {
        "HTTP://M.Example.NET/en/1?x#y": ("m.example.net", "/en/1", "example.net/en/"), "http://a.net/q": ("a.net", "/q", "net/"),
        "x://a.net": ("a.net", "", None), "x://anet/": ("anet", "/", None), "no scheme": ("", "", None), None: ("", "", None),
        "x://e.org/fr/?u=a://b": ("e.org", "/fr/", "org/fr/"), "x://h?q/": ("h", "", None),
    }
    pages = spark.createDataFrame([(u, "old") for u in cases], "url string, verdict string")
    rules = {"net/": "block", "example.net/en/": "allow", "org/fr/": "allow"}
    for row in url_filter.filter_urls(pages, rules).collect():
        assert (row.host, row.path, row.rule) == cases[row.url]
        assert row.verdict == rules.get(row.rule, row.verdict) and row.verdict in ("allow", "block")
    assert url_filter.filter_urls(pages.limit(0), rules).count() == 0


def test_url_model_on_held_out_hosts():
    urls = [(f"{'cheap-pills' if i % 3 == 0 else 'garden'}{i}.example", f"/p/{i}") for i in range(300)]
    w = url_filter.fit_urls(urls[:200], [i % 3 == 0 for i in range(200)])
    guessed = [w[url_filter.ngram_bins(*u)].sum() + w[-1] > 0 for u in urls[200:]]
    assert guessed == [i % 3 == 0 for i in range(200, 300)]


def test_top_k_equals_brute_force_over_shards(spark):
    rng = np.random.default_rng(1)
    vectors = rng.integers(-9, 9, (900, 6))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(None, [1] * 6), (5000, None)]
    found = topk.top_k(spark.createDataFrame(rows, "id long, vector array<long>"), "id % 50 = 0", k=5, shard_rows=200)
    expected = set()
    for q in range(0, 900, 50):
        best = sorted((-int(s), i) for i, s in enumerate(vectors @ vectors[q]) if i != q)[:5]
        expected |= {(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)}
    assert {tuple(r) for r in found.collect()} == expected


def test_quality_model_separates_noise_from_prose(spark):
    noisy = lambda i: " ".join(f"{w}$$$" for w in prose(i, 50).upper().split())
    texts = [(i, noisy(i) if i % 5 == 0 else prose(i, 80)) for i in range(400)] + [(900, None), (901, "")]
    labels = spark.createDataFrame([(i, int(i % 5 > 0)) for i in range(0, 200)] + [(3, None)], "doc_id long, quality int")
    docs = documents(spark, texts, quality="clash")
    scored = docs.select("doc_id", quality.quality_score(docs, labels).alias("s")).where("doc_id >= 200").collect()
    assert all(0 <= r.s <= 1 for r in scored)
    assert np.mean([(r.s >= 0.5) == (r.doc_id % 5 > 0) for r in scored if r.doc_id < 900]) > 0.95
    assert docs.select(quality.quality_score(docs, labels.limit(0)).alias("s")).distinct().collect() == [(0.5,)]


def test_boilerplate_lines_go_and_copies_stay(spark):
    texts = [(i, f"Menu\n\n{prose(i, 20)}") for i in range(20)] + [(50 + i, prose(99, 30)) for i in range(9)] + [(70, None), (71, "")]
    docs = documents(spark, texts, source="s", lines="clash", page="clash")
    found = {r.doc_id: r for r in line_dedup.drop_boilerplate(docs, boilerplate_ratio=0.2).collect()}
    assert found[3].text == "\n" + prose(3, 20) and found[3].n_dropped_lines == 1
    assert found[55].text == prose(99, 30) and found[70].text is None and found[71].text == ""
    assert len(found) == len(texts) and line_dedup.drop_boilerplate(docs.limit(0)).count() == 0


def test_short_pages_of_mostly_menu_lines_lose_them(spark):
    menu, article = f"Home\n{prose(1, 12)}\n{prose(2, 12)}", f"{prose(3, 9)}\n{prose(4, 9)}"
    texts = [(i, f"{menu}\nPhoto {i}") for i in range(20)] + [(20 + i, f"Home\n{article}") for i in range(9)]
    texts += [(30 + i, menu) for i in range(9)]
    found = {r.doc_id: r for r in line_dedup.drop_boilerplate(documents(spark, texts, source="s"), boilerplate_ratio=0.2).collect()}
    assert all((found[i].text, found[i].n_dropped_lines) == (f"Photo {i}", 3) for i in range(20))
    assert all((found[i].text, found[i].n_dropped_lines) == (article, 1) for i in range(20, 29))
    assert all((found[i].text, found[i].n_dropped_lines) == ("", 3) for i in range(30, 39))


def test_byte_bpe_equals_whole_text_encoding(spark):
    import tiktoken

    ranks = bpe.load_ranks(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken")
    whole = tiktoken.Encoding("whole", pat_str=bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = ODD + [(5, "another text of the same id"), (30, "<|endoftext|> 'S ''s   \n\n x")]
    found = bpe.encode(documents(spark, texts, ids="clash", block="clash"), ranks)
    rows = found.withColumn("bytes", bpe.decoded(spark, ranks, F.col("ids"))).collect()
    expected = [(i, np.array(whole.encode_ordinary(t or ""), "<u4").tobytes(), (t or "").encode()) for i, t in texts]
    assert sorted((str(r.doc_id), bytes(r.ids), bytes(r.bytes)) for r in rows) == sorted((str(i), *x) for i, *x in expected)
    assert all(4 * r.n_tokens == len(r.ids) for r in rows)


def test_elias_fano_keeps_every_number():
    for values in ([], [0], [5, 5, 5], [0, 1, 2, 1 << 20], [0, 3, 2**64 - 1], np.cumsum(np.random.default_rng(2).integers(0, 900, 5000))):
        values = np.array(values, np.uint64)
        coded, _ = token_files.EliasFano.from_bytes(token_files.EliasFano.encode(values).to_bytes(), 0)
        assert coded.values().tolist() == values.tolist()
        assert [coded.select(i) for i in range(0, len(values), 7)] == values[::7].tolist()


def test_token_files_keep_document_ids_in_few_bits():
    for doc_ids in ([None, None, -(2**63), -1, 0, 0, 2**63 - 1], [None], []):
        found, ends, ids = token_files.unpack_file(token_files.pack_file(doc_ids, [b"\7\0\1\0"] * len(doc_ids), 2))
        assert found == doc_ids and ids.tolist() == [7, 1] * len(doc_ids)
        assert [ends.select(i) for i in range(ends.n)] == list(range(2, 2 * len(doc_ids) + 1, 2))
    assert len(token_files.pack_file(list(range(10**12, 10**12 + 80_000, 8)), [b"\1\0"] * 10_000, 2)) < 20_000 + 10_000


def test_token_files_round_trip(spark, scratch_dir):
    from tokenizers import Tokenizer

    with open(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json", encoding="utf-8") as file:
        text = file.read()
    whole = Tokenizer.from_str(text)
    texts = ODD + [(30, "The THE the., it's <|endoftext|>x <|ENDOFTEXT|> A\u0301 \x1c b \u00e9t\u00e9!! a's. x_$ 12%")]
    folder = f"{scratch_dir}/tokens"
    token_files.write_token_files(documents(spark, texts, path="clash"), folder, text, end_id=1)
    found, start = {r.doc_id: r for r in token_files.read_token_files(spark, folder).collect()}, 0
    for i, t in sorted(texts, key=lambda x: (x[0] is not None, x[0])):
        ids = np.array(whole.encode(t or "", add_special_tokens=False).ids + [1], "<u4")
        assert (found[i].start, found[i].n_tokens, found[i].ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_leaks_whole_reordered_and_clean(spark):
    item = prose(1, 30).split()
    moved = " ".join(item[15:] + ["between"] + item[:15]).upper().replace(" ", ", ")
    docs = documents(spark, [(1, prose(2, 40) + " " + " ".join(item)), (2, moved), (3, prose(3, 500)), (4, None), (5, "")], leaks="old")
    items = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, ""), (10, "two words")], "item_id long, text string")
    found = {r.doc_id: [x.item_id for x in r.leaks] for r in decontaminate.contaminated(docs, items).collect()}
    assert found == {1: [7], 2: [7], 3: [], 4: [], 5: []}
    assert {len(r.leaks) for r in decontaminate.contaminated(docs, items.limit(0)).collect()} == {0}


def test_tiles_equal_brute_force():
    def model(text, item, min_words):
        used, covered = [False] * len(text), [False] * len(item)
        for n in range(min(len(text), len(item)), min_words - 1, -1):
            for at in range(len(item) - n + 1):
                for start in () if any(covered[at : at + n]) else range(len(text) - n + 1):
                    if text[start : start + n] == item[at : at + n] and not any(used[start : start + n]):
                        used[start : start + n] = covered[at : at + n] = [True] * n
                        break
        return covered

    pick = random.Random(4)
    for words in (1, 2, 3, 8) * 50:
        item = [pick.randint(1, words) for _ in range(pick.randint(3, 20))]
        text = [pick.randint(0, words) for _ in range(pick.randint(0, 40))] + item[pick.randint(0, 9) :]
        found = decontaminate.tile(np.array(text, np.uint64), np.array(item, np.uint64), 3)
        assert found.tolist() == model(text, item, 3)


def test_long_items_are_tiled_in_good_time():
    item = np.random.default_rng(1).integers(1, 5000, 4000).astype(np.uint64)
    assert decontaminate.tile(np.r_[item[2000:], np.zeros(16000, np.uint64), item[:2000]], item, 5).all()


def test_repeats_equal_brute_force(spark):
    shared = prose(42, 50)
    texts = [x for x in ODD if x[0] is not None] + [(20 + i, f"{prose(i, 15)} {shared} {prose(-i, 15)}") for i in range(5)]
    texts += [(40, f"{shared} x {shared}"), (41, shared[:60])]
    found = {r.doc_id: r for r in repeats.remove_repeats(documents(spark, texts, kept="clash")).collect()}
    seen = set()
    for i, text in sorted(texts):
        words = (text or "").encode().split()
        gone = set()
        for at in range(len(words) - 19):
            window = tuple(words[at : at + 20])
            gone |= set(range(at, at + 20)) if window in seen else set()
            seen.add(window)
        kept = b" ".join(w for at, w in enumerate(words) if at not in gone).decode()
        assert (found[i].kept, found[i].n_words, found[i].n_removed) == (kept, len(words), len(gone)), i
    assert repeats.remove_repeats(documents(spark, texts).limit(0)).count() == 0


def test_long_words_with_swapped_halves_differ(spark):
    left, right = "ab" * 2048, "cd" * 2048
    texts = [(1, f"{left}{right} {prose(1, 19)}"), (2, f"{right}{left} {prose(1, 19)}"), (3, f" {left}{right}\t{prose(1, 19)} end")]
    found = repeats.remove_repeats(documents(spark, texts))
    assert {r.doc_id: r.n_removed for r in found.collect()} == {1: 0, 2: 0, 3: 20}


def test_texts_stay_in_place_when_repeats_are_removed(spark):
    plan = repeats.remove_repeats(documents(spark, ODD))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Bucketed: true" in plan


def test_archive_round_trip(spark, scratch_dir):
    import base64

    pages = [(3, "http://a/\r\nX: y", "same"), (1, "http://b/", "same"), (2, None, None), (4, "http://c/", ""), (5, "u", "é" * 9)]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string").withColumn("header", F.lit("clash"))
    warc.write_archive(frame, f"{scratch_dir}/archive")
    records = warc.read_archive(spark, f"{scratch_dir}/archive")
    found = {r.page_id: r for r in records.collect()}
    for i, _, html in pages:
        body = (html or "").encode()
        assert bytes(found[i].payload) == body and found[i].payload_bytes == len(body)
        assert found[i].payload_digest == base64.b32encode(hashlib.sha1(body).digest()).decode()
    assert {i: r.refers_to for i, r in found.items()} == {1: None, 2: None, 3: 1, 4: 2, 5: None}
    assert found[3].record_type == "revisit" and "\r\nX:" not in found[3].header
    profile = "\r\nWARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\n"
    assert {i for i, r in found.items() if profile in r.header} == {3, 4}
    warc.export_warc(records.coalesce(1).where("page_id = 5"), f"{scratch_dir}/warc")
    (name,) = [n for n in os.listdir(f"{scratch_dir}/warc") if n.startswith("part-")]
    with open(f"{scratch_dir}/warc/{name}", "rb") as file:
        assert file.read() == found[5].header.encode() + ("é" * 9).encode() + b"\r\n\r\n"


def test_damaged_headers_fail_when_read(spark, scratch_dir):
    pages = spark.createDataFrame([(1, "u", "same"), (2, "u", "same")], "page_id long, url string, html string")
    warc.write_archive(pages, f"{scratch_dir}/whole")
    headers, payloads = (spark.read.parquet(f"{scratch_dir}/whole/{name}") for name in ("headers", "payloads"))
    changed = lambda old, new: headers.withColumn("header", F.regexp_replace("header", old, new))
    # headers damaged on purpose
    cases = [
        changed("Length: 4", "Length: 5"),
        changed("sha1:.", "sha1:1"),
        changed("Type: revisit", "Type: response"),
        changed("Refers-To: <urn:uuid:.", "Refers-To: <urn:uuid:x"),
        headers.withColumn("content", F.lit("none")),
    ]
    for i, damaged in enumerate(cases):
        damaged.write.parquet(f"{scratch_dir}/{i}/headers")
        payloads.write.parquet(f"{scratch_dir}/{i}/payloads")
        with pytest.raises(Exception, match="damaged header"):
            warc.read_archive(spark, f"{scratch_dir}/{i}").select("page_id", "record_type").collect()


def test_word_ids_equal_the_whole_tokenizer_on_odd_texts():
    import pyarrow as pa
    from tokenizers import Tokenizer

    with open(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json", encoding="utf-8") as file:
        tokenizer = file.read()
    # made-up texts: stops, contractions, control characters, other scripts, special token strings
    texts = ["", None, "   a B", "\x1cab\x1d c", "don't STOP!!! it's 42nd", "ÀÉ été İx ẞ ﬁ", "日本語 текст", "<|endoftext|> x", "..a.. b''s", "x" * 5000]
    whole = Tokenizer.from_str(tokenizer)
    want = [whole.encode(t or "", add_special_tokens=False).ids for t in texts]
    found = token_files.WordEncoder(tokenizer, 2).encode(pa.array([t and t.encode() for t in texts], pa.string()).cast(pa.binary()))
    assert [np.frombuffer(ids, "<u2").tolist() for ids in found] == want


def test_capitals_whose_small_form_has_an_accent(spark, scratch_dir):
    from tokenizers import Tokenizer

    path = f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    with open(path, encoding="utf-8") as file:
        tokenizer = file.read()
    texts = ["YENİ.", "İ, İstanbul! Aİ", "GÜL."]
    token_files.write_token_files(documents(spark, list(enumerate(texts))), f"{scratch_dir}/ids", tokenizer, end_id=1)
    found = {r.doc_id: (r.n_tokens, r.ids_crc32) for r in token_files.read_token_files(spark, f"{scratch_dir}/ids").collect()}
    for i, text in enumerate(texts):
        ids = Tokenizer.from_str(tokenizer).encode(text, add_special_tokens=False).ids + [1]
        assert found[i] == (len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
    with open(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json", encoding="utf-8") as file, pytest.raises(ValueError):
        token_files.check_tokenizer(file.read())
