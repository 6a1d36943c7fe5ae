"""License search, vector codes and whitening against brute force, on rows made up for the tests."""

import hashlib
import random
import re
from itertools import groupby

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from costlens.llm import queries
from costlens.llm.licenses import TEMPLATES, Template, find_licenses
from costlens.llm.vector_codes import compress_vectors, restore_vectors
from costlens.llm.whitening import principal_directions, whiten_vectors

NOTICE = "Permission is hereby granted free of charge (to any person) obtaining a copy of the software and associated documentation files"


def plain_words(text):
    lower = "".join(c.lower() if c.isascii() else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def test_license_blocks_equal_brute_force(spark):
    templates = (
        Template("exact", "a b a", exact=True), Template("one", "c", exact=True), Template("loose", "d e f g h i j"), Template("mixed", "a a d b e B é"))
    chance = random.Random(3)
    texts = [None, "", "  ", "a b a b a B-A", "é É c", "a b a " * 5000, NOTICE]
    texts += [" ".join(chance.choices("abcdefghijklé,", k=chance.randrange(90))) for _ in range(200)]
    rows = [(i % 190, t, "x") for i, t in enumerate(texts)] + [(None, "c", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, licenses string").repartition(5)
    found = find_licenses(docs, templates=templates, containment=0.75).collect()

    def expected(text):
        words = plain_words(text)
        for t in templates:
            wanted = plain_words(t.text)
            size = len(wanted)
            for start in range(0, len(words), size):
                block = words[start : start + 2 * size]
                if t.exact:
                    yield from ((t.label, at, 1.0) for at in range(start, start + size) if words[at : at + size] == wanted)
                elif len(set(block) & set(wanted)) >= 0.75 * len(set(wanted)):
                    yield t.label, start + next(i for i, w in enumerate(block) if w in wanted), len(set(block) & set(wanted)) / len(set(wanted))

    order = lambda answers: sorted(answers, key=repr)
    assert order((r.doc_id, r.n_words, sorted((m.label, m.start, m.score) for m in r.licenses)) for r in found) == order(
        (key, len(plain_words(text)), sorted(expected(text))) for key, text, _ in rows)


def test_notices_are_found_and_prose_is_left_alone(spark):
    prose = "The committee released the report under the usual terms, and all members have rights to comment on the general state of public work."
    docs = spark.createDataFrame([(1, f"Some code.\n# {NOTICE}.\nMore code."), (2, prose * 50), (3, "Released under the\nMIT License.")], "doc_id long, text string")
    labels = {r.doc_id: {m.label for m in r.licenses} for r in find_licenses(docs).collect()}
    assert labels == {1: {"mit"}, 2: set(), 3: {"mit"}}
    assert len({t.label for t in TEMPLATES}) > 8
    assert find_licenses(docs.filter("doc_id < 0")).count() == 0


def write(frame, folder, name):
    frame.write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_license_report(spark, tmp_path):
    texts = {1: "CC BY, all rights reserved. All Rights\nReserved", 2: None, 3: "GNU General Public License", 4: "cc by"}
    folder = write(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), tmp_path, "documents")
    found = {r.doc_id: tuple(r)[1:] for r in queries.license_notices(spark, folder).collect()}
    assert found == {
        1: (8, 3, 0, 5, "cc-by,reserved", "cc-by,reserved", 1.0), 2: (0, 0, None, None, "", "", 0.0),
        3: (4, 1, 1, 1, "gpl", "gpl", 1.0), 4: (1, 0, None, None, "", "", 0.0)}


def vector_rows(n, width, seed=0, copies=0):
    """Vectors with ties, copies and unusable ones among them."""
    draw = np.random.default_rng(seed)
    rows = [(int(k), [float(x) for x in draw.normal(size=width).round(2) * draw.choice([0.1, 1, 1000])], [None, 1, 2][k % 3]) for k in range(n)]
    rows += [(n + k, rows[5][1], 1) for k in range(copies)]
    odd = [(-1, None, 1), (-2, [1.0, None] + [0.0] * (width - 2), 1), (-3, [float("nan")] * width, 1), (-4, [float("inf")] * width, None), (-5, [], 1), (9999, [1.0], 1)]
    return rows + odd, rows


SCHEMA = "vec_id long, embedding array<double>, label int"


def slow_codes(rows, parts, entries, rounds):
    """Codebooks and codes by comparing every part with every entry, in Python integers."""
    x = np.floor(np.array([r[1] for r in sorted(rows)]) * 256).astype(np.int64).astype(object).reshape(len(rows), parts, -1)
    books = x[:entries].transpose(1, 0, 2).copy()
    for turn in range(rounds + 1):
        squares = np.array([[((x[:, p] - e) ** 2).sum(axis=1) for e in books[p]] for p in range(parts)])
        code = squares.argmin(axis=1)
        if turn < rounds:
            for p in range(parts):
                for e in set(code[p]):
                    members = x[code[p] == e, p]
                    books[p][e] = members.sum(axis=0) // len(members)
    return books, code.T, squares.min(axis=1).sum(axis=0)


@pytest.mark.parametrize("n, entries, rounds", [(700, 64, 2), (700, 16, 6), (9, 64, 2), (1, 64, 3)])
def test_codes_equal_brute_force(spark, n, entries, rounds):
    rows, usable = vector_rows(n, 12, copies=30 if n > 100 else 0)
    found, books = compress_vectors(spark.createDataFrame(rows, SCHEMA).withColumn("x", F.lit(1)).repartition(4), parts=4, entries=entries, rounds=rounds)
    expected_books, codes, errors = slow_codes(usable, 4, entries, rounds)
    assert (books == expected_books).all()
    assert [(r.id, list(r.code), r.error) for r in sorted(found.collect())] == [
        (row[0], list(code), error) for row, code, error in zip(sorted(usable), codes, errors)]
    restored = {r.id: np.array(r.vector) for r in restore_vectors(found, books).collect()}
    for key, vector, _ in usable:
        error = next(e for row, e in zip(sorted(usable), errors) if row[0] == key)
        assert np.linalg.norm(restored[key] - np.array(vector)) <= (error**0.5 + 12**0.5) / 256


def test_codes_without_vectors_and_with_a_wrong_length(spark):
    rows = spark.createDataFrame(vector_rows(5, 10)[0], SCHEMA)
    found, books = compress_vectors(rows.filter("embedding is null"))
    assert found.count() == 0 and books.size == 0
    with pytest.raises(ValueError, match="10 components"):
        compress_vectors(rows, parts=4)


def test_code_report(spark, tmp_path):
    rows, usable = vector_rows(150, 32, seed=4)
    found = queries.compressed_vectors(spark, write(spark.createDataFrame(rows, SCHEMA), tmp_path, "embeddings")).toPandas().sort_values("vec_id")
    books, codes, errors = slow_codes(usable, 16, 64, 2)
    assert found["code"].tolist() == ["".join(f"{c:02x}" for c in code) for code in codes]
    by_label = pd.Series(errors).groupby([r[2] or 0 for r in sorted(usable)]).transform("sum")
    assert found["label_error"].tolist() == by_label.tolist()
    assert set(found["codebooks_sha256"]) == {hashlib.sha256(",".join(str(v) for p in books for e in p for v in e).encode()).hexdigest()}


def spectra():
    draw = np.random.default_rng(7)
    turn = np.linalg.qr(draw.normal(size=(20, 20)))[0]
    yield "plain", draw.normal(size=(500, 20))
    yield "equal variances", np.vstack([np.eye(20), -np.eye(20)])
    yield "nearly equal variances", np.vstack([np.eye(20), -np.eye(20)]) + 1e-9 * draw.normal(size=(40, 20))
    yield "pairs of equal variances", np.diag(np.repeat(np.arange(1.0, 11), 2)) @ turn
    yield "few rows", draw.normal(size=(5, 20))
    yield "constant columns", np.hstack([draw.normal(size=(50, 3)), np.zeros((50, 17))])
    yield "falling fast", draw.normal(size=(500, 20)) * 10.0 ** -np.arange(20)
    yield "nothing", np.zeros((30, 20))


@pytest.mark.parametrize("rows", [pytest.param(rows, id=name) for name, rows in spectra()])
def test_principal_directions(rows):
    triangle = np.linalg.qr(rows, mode="r")
    triangle = np.vstack([triangle, np.zeros((20 - len(triangle), 20))])
    squares, vectors = principal_directions(triangle)
    product = rows.T @ rows
    largest = max(squares[0], 1e-300)
    assert np.abs(squares - np.linalg.eigvalsh(product)[::-1]).max() <= 1e-13 * largest
    assert np.abs(vectors.T @ vectors - np.eye(20)).max() < 1e-13
    assert np.abs(product @ vectors - vectors * squares).max() <= 1e-13 * largest


def test_whitened_vectors(spark, tmp_path):
    rows, usable = vector_rows(400, 40, seed=2, copies=50)
    folder = write(spark.createDataFrame(rows, SCHEMA).withColumn("component", F.lit("x")).repartition(40), tmp_path, "embeddings")
    found = queries.whitened_vectors(spark, folder).toPandas().sort_values(["vec_id", "component"])
    x = np.floor(np.array([r[1] for r in sorted(usable)]) * 64).astype(int) + 1_000_000
    n, sums = len(x), x.sum(axis=0)
    assert found["n"].unique().tolist() == [n] and len(found) == 32 * n
    assert found["deviation"].tolist() == np.repeat(((n * x - sums) ** 2).sum(axis=1), 32).tolist()
    variances, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    variances, axes = variances[::-1], axes[:, ::-1]
    white, expected = found["whitened"].to_numpy().reshape(n, 32), (x - sums / n) @ axes[:, :32] / np.sqrt(variances[:32])
    assert np.allclose(white * np.sign((white * expected).sum(axis=0)), expected, atol=1e-8)
    assert np.allclose(found["explained"].to_numpy()[:32], variances[:32] / variances.sum(), rtol=1e-10)
    assert found["identity_error"].nunique() == 1 and found["identity_error"].iloc[0] < 1e-10


def test_whitening_without_variance(spark):
    same = spark.createDataFrame([(1, [0.5, 2.0], 1), (1, [0.5, 2.0], 1), (None, [0.5, 2.0], None)], SCHEMA)
    found = whiten_vectors(same).collect()
    assert len(found) == 6 and {(r.whitened, r.deviation, r.explained, r.identity_error) for r in found} == {(None, 0, 0.0, 0.0)}
    assert whiten_vectors(same.filter("vec_id = 7")).count() == 0
    line = whiten_vectors(spark.createDataFrame([(k, [float(k), 3.0], 1) for k in range(9)], SCHEMA)).filter("component = 2")
    assert {r.whitened for r in line.collect()} == {None}
