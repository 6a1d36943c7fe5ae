"""Near-duplicates, vector links, mixing, packing, URL rules and archives against brute force or exact round trips.

All texts, URLs and pages here are made up for the tests.
"""

import base64
import hashlib
import os
import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from costlens.llm import vector_links
from costlens.llm.components import connected_components
from costlens.llm.mixing import mix, mix_report
from costlens.llm.packing import encoder, pack, sequences, token_ids, vocabulary
from costlens.llm.simhash import fingerprint, first_of_each_group, links, near_duplicates
from costlens.llm.url_filter import fit_classifier, judge_urls, with_parts
from costlens.llm.warc import page_records, read_archives, write_archives


class Groups:
    """Union-find over any values, groups named by their smallest member."""

    def __init__(self, members):
        self.up = {m: m for m in members}

    def find(self, a):
        while self.up[a] != a:
            a = self.up[a]
        return a

    def join(self, a, b):
        a, b = self.find(a), self.find(b)
        self.up[max(a, b)] = min(a, b)


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(i + 1, i) for i in range(100, 160)] + [(7, i) for i in range(8, 60)] + [(5, 5), (7, 8)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "src long, dst long")).collect()}
    groups = Groups({n for e in edges for n in e if e[0] != e[1]})
    for a, b in edges:
        if a != b:
            groups.join(a, b)
    assert found == {n: groups.find(n) for n in groups.up}


def slow_fingerprint(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([b" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


@pytest.mark.parametrize("text", [None, "", "One", "A b", "É a B c\u00a0d e", "a b c " * 700, " ".join(map(str, range(1000)))])
def test_fingerprint(text):
    assert fingerprint(text) == slow_fingerprint(text)


@pytest.mark.parametrize("max_posting", [2, 64])
def test_links_find_all_groups_of_close_fingerprints(spark, max_posting):
    draw = random.Random(1)
    marks = {draw.getrandbits(64) for _ in range(60)}
    for mark in list(marks)[:20]:
        marks |= {mark ^ 1 << draw.randrange(64) ^ 1 << draw.randrange(64) for _ in range(20)}
    signed = sorted(m - (1 << 64) if m >> 63 else m for m in marks)
    table = spark.createDataFrame([(m,) for m in signed], "fingerprint long")
    found, wanted = Groups(signed), Groups(signed)
    for row in links(table, max_posting=max_posting).collect():
        assert ((row.src ^ row.dst) & (1 << 64) - 1).bit_count() <= 2
        found.join(row.src, row.dst)
    for i, a in enumerate(signed):
        for b in signed[:i]:
            if ((a ^ b) & (1 << 64) - 1).bit_count() <= 2:
                wanted.join(a, b)
    assert all(found.find(m) == wanted.find(m) for m in signed)


def test_copies_and_empty_texts_form_groups(spark):
    rows = [(5, "a b c d"), (3, "A B C D"), (9, None), (4, ""), (8, "q r s t u v w"), (8, "q r s t u v w")]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.component_id) for r in found) == [(3, 3), (4, 4), (5, 3), (8, 8), (8, 8), (9, 4)]
    assert {r.fingerprint for r in found if r.doc_id in (4, 9)} == {"0" * 16}


def test_one_row_of_each_group_stays_whatever_its_key(spark):
    rows = [(None, "a b c d"), (None, "q r s t u v w"), (None, "Q R S T U V W"), (7, "one two three four"), (7, "five six seven eight nine"), (7, "Five six seven eight nine"), (2, "k l m n o"), (None, "K l m n o"), (1, "k L m n o")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = first_of_each_group(docs)
    assert kept.columns == docs.columns
    found = [(r.doc_id, r.text.lower()) for r in kept.collect()]
    assert sorted(found, key=str) == sorted([(None, "a b c d"), (None, "q r s t u v w"), (7, "one two three four"), (7, "five six seven eight nine"), (1, "k l m n o")], key=str)


@pytest.mark.parametrize("cell,block", [(1000, 512), (20, 16)])
def test_vector_links_equal_brute_force(spark, monkeypatch, cell, block):
    monkeypatch.setattr(vector_links, "CELL", cell)
    monkeypatch.setattr(vector_links, "BLOCK", block)
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(12, 6))
    vectors = [(centres[i % 12] + draw.normal(scale=0.12, size=6)).tolist() for i in range(300)]
    vectors += [vectors[0]] * 5 + [None, [0.0] * 6, [None] * 6, [float("nan")] * 6, [float("inf")] + [1.0] * 5, [1.0, 2.0], [-0.0, 1.0], [0.0, 1.0], []]
    rows = [(i, v, i % 2 if i % 50 else None) for i, v in enumerate(vectors)]
    found = {r.vec_id: r for r in vector_links.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    usable = lambda v: bool(v) and None not in v and np.isfinite(v).all() and any(v)
    groups, n_links = Groups(range(len(rows))), dict.fromkeys(range(len(rows)), 0)
    for i, a, la in rows:
        for j, b, lb in rows[:i]:
            if la is not None and la == lb and usable(a) and usable(b) and len(a) == len(b) and np.dot(a, b) / np.linalg.norm(a) / np.linalg.norm(b) >= 0.98:
                groups.join(i, j)
                n_links[i] += 1
                n_links[j] += 1
    assert {i: (r.n_links, r.component_id, r.kept) for i, r in found.items()} == {i: (n_links[i], groups.find(i), groups.find(i) == i) for i in n_links}


def test_mix_meets_targets_and_agrees_between_runs(spark):
    draw = random.Random(2)
    rows = [(i, "w " * draw.randrange(60), draw.choice(["a", "a", "a", "b", "c", None, "é"])) for i in range(3000)] + [(9999, None, "a"), (9998, "", "empty")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    report = mix_report(docs).toPandas()
    again = mix_report(docs.repartition(5)).toPandas().set_index("doc_id").loc[report.doc_id].taken
    assert (again.to_numpy() == report.taken.to_numpy()).all()
    assert (report.taken <= 3 * report["size"]).all()
    report["source"] = report.doc_id.map({i: s or "~" for i, _, s in rows})
    by = report.groupby("source").agg(size=("size", "sum"), stated=("source_size", "first"), target=("target", "first"), taken=("taken", "sum"))
    assert (by["size"] == by.stated).all() and ((by.taken - by.target).abs() <= 30).all()
    weights, targets, unmet = dict(zip(["a", "b", "c", "empty", "é", "~"], [5, 2, 1, 5, 2, 1])), {}, set(by.index)
    while True:
        share = (by["size"].sum() - sum(targets.values())) / sum(weights[s] for s in unmet)
        over = [s for s in unmet if share * weights[s] > 3 * by["size"][s]]
        if not over:
            break
        targets |= {s: 3 * by["size"][s] for s in over}
        unmet -= set(over)
    targets |= {s: share * weights[s] for s in unmet}
    assert all(by.target[s] == pytest.approx(t) for s, t in targets.items())
    mixed = mix(docs)
    assert mixed.columns == docs.columns
    assert mixed.filter("text like 'w%'").select(F.sum(F.length("text") / 2)).first()[0] == report.taken.sum()


def test_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert mix_report(docs).count() == mix(docs).count() == near_duplicates(docs).count() == 0
    assert pack(docs, ranks_file()).count() == 0


def ranks_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def test_encoder_equals_the_tokenizer_of_the_same_vocabulary():
    whole = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    fast = encoder(*vocabulary(ranks_file()))
    draw = random.Random(4)
    texts = ["<|endoftext|> x", "a  <|endoftext|><|endoftext|>\n b<|endoftext|", "don't  I'LL\r\n\r\n \t x", "a" * 5000, " " * 999] + ["".join(chr(draw.choice([32, 10, *range(33, 900), 0x4E00, 0x1F600])) for _ in range(200)) for _ in range(200)]
    for text in texts:
        assert fast.encode(text, allowed_special="all") == whole.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("text", [" " * 1_000_000 + "x", "a" + "\n" * 1_200_000, "\t \n" * 500_000 + "<|endoftext|>"], ids=["blanks", "line feeds", "mixed"])
def test_very_long_white_space_has_the_ids_of_the_tokenizer(text):
    whole = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    assert token_ids(text, *vocabulary(ranks_file())) == whole.encode(text, add_special_tokens=False).ids


def test_packed_pieces_restore_every_document(spark):
    rows = [(i, "word é " * (i * 37 % 900)) for i in range(60)] + [(100, None), (101, "x" * 40_000), (102, "a <|endoftext|> b"), (103, " " * 1_000_000), (3, "word é " * 111)]
    pieces = pack(spark.createDataFrame(rows, "doc_id long, text string").repartition(4), ranks_file(), length=256)
    tokens = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    found = pieces.toPandas().sort_values(["sequence_id", "offset"])
    sizes = found.groupby("sequence_id").length.sum()
    assert (sizes[:-1] == 256).all() and sizes.iloc[-1] <= 256
    assert (found.offset == found.groupby("sequence_id").length.cumsum() - found.length).all()
    restored = found[found.doc_id != 3].sort_values(["doc_id", "start"]).groupby("doc_id").ids.agg(lambda parts: np.frombuffer(b"".join(parts), "<u4").tolist())
    assert restored.to_dict() == {i: [*tokens.encode(t or "", add_special_tokens=False).ids, 0] for i, t in rows if i != 3}
    whole = sequences(pieces, 256).collect()
    assert {len(r.input_ids) for r in whole if r.n_tokens == 256} == {1024}
    assert len(whole) == len(sizes)


def test_url_rules(spark):
    urls = [None, "x.com/en", "HTTP://WWW.Example.COM/en/x?y", "https://a.example.com/en/", "https://example.com#/en/", "a://notexample.com/en/", "http://x.net/fr/?q", "http://xnet/fr/"]
    rows = judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")).orderBy("page_id").collect()
    assert [(r.host, r.path, r.rule) for r in rows] == [
        ("", "", None), ("", "", None), ("www.example.com", "/en/x", "www.example.com/en/"), ("a.example.com", "/en/", "example.com/en/"),
        ("example.com", "", None), ("notexample.com", "/en/", "com/"), ("x.net", "/fr/", "net/fr/"), ("xnet", "/fr/", None)]
    assert [r.verdict for r in rows][:4] == ["allow", "allow", "allow", "block"]


def test_url_classifier_on_held_out_urls(spark):
    url = lambda i, word: (f"http://h{i}.example.org/{word}/{i}", "block" if word == "casino" else "allow")
    examples = spark.createDataFrame([url(i, w) for i in range(80) for w in ("casino", "news")], "url string, verdict string")
    pages = spark.createDataFrame([url(i, w) for i in range(500, 600) for w in ("casino", "news")], "url string, wanted string")
    judged = judge_urls(pages, rules=(), labelled=examples)
    assert judged.filter("verdict = wanted").count() >= 195


def test_url_classifier_knows_unwanted_sites_and_leaves_others_alone(spark):
    # Hosts made up for the test; none of them is an example.
    unwanted = [f"http://{w}.example.com/en/{i}" for i, w in enumerate(["casino-royal", "big-bets", "online-pills", "adtrack-ads", "poker-slots", "xxx-porn", "cheap-viagra", "free-torrents"])]
    ordinary = [f"https://{w}.example.org/de/{i}.html" for i, w in enumerate(["smith-family", "www.rivertown", "blog.mountain", "bakery", "m.fluss", "physics", "old-books", "tthhe", "quartz", "ornithology"])]
    judged = judge_urls(spark.createDataFrame([(u, "block") for u in unwanted] + [(u, "allow") for u in ordinary], "url string, wanted string"), rules=())
    right = {r.wanted: r.share for r in judged.groupBy("wanted").agg(F.avg((F.col("verdict") == F.col("wanted")).cast("int")).alias("share")).collect()}
    assert right["block"] >= 0.8 and right["allow"] == 1.0, judged.select("url", "block_score").collect()


def test_url_classifier_learns_a_rare_verdict_beside_many_copies(spark):
    url = lambda i, word: (f"http://h{i}.example.org/{word}/{i}", "block" if word == "casino" else "allow")
    examples = [url(i, "news") for i in range(2000)] + [url(0, "news")] * 3000 + [url(i, "casino") for i in range(5)]
    labelled = with_parts(spark.createDataFrame(examples, "url string, verdict string"))
    model = fit_classifier(labelled, training_urls=100)
    assert model is not None and model.summary.predictions.count() < 100
    assert model.summary.predictions.filter("label = 1").count() == 5


@pytest.mark.parametrize("segment_bytes", [7, 100, 1 << 20])
def test_archives_round_trip(spark, tmp_path, segment_bytes):
    # The last payloads imitate the start of a record, which must not split them.
    payloads = ["", None, "é" * 3000, "x\r\n", "\r\n\r\n", "\r\n\r\nWARC/1.1\r\n" * 40, "WARC/1.1\r\nx", "x\r\n\r\nWARC/1.1", "a\r\n\r\nWARC/1.1\r", "é" * 3000]
    pages = spark.createDataFrame([(i, f"http://x/{i} é\r\n", p) for i, p in enumerate(payloads)], "page_id long, url string, html string")
    write_archives(pages, str(tmp_path / "out"), segment_bytes=segment_bytes)
    found = {int(r.id): r for r in page_records(read_archives(spark, str(tmp_path / "out"))).collect()}
    data = [(p or "").encode() for p in payloads]
    assert len(found) == len(payloads) and all(r.intact for r in found.values())
    for i, content in enumerate(data):
        first = data.index(content)
        assert found[i].payload_digest == base64.b32encode(hashlib.sha1(content).digest()).decode()
        assert (found[i].payload_bytes, found[i].type) == (len(content), "response" if first == i else "revisit")
        assert found[i].refers_to == (None if first == i else str(first))
