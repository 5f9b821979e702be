"""Source mixing, whitened embeddings and tokenizer alignment against brute force, on small made-up rows."""

import collections
import hashlib
import math
import os
import random

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ordertide.llm import alignment, mixing, whitening

DOCUMENTS = "doc_id long, text string, source string, size string, target string"


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


# Mixing ---------------------------------------------------------------------------------


def by_number(*weights):
    from pyspark.sql import functions as F

    return lambda sources: sources.withColumn("weight", F.get(F.array(*map(F.lit, weights)), (F.col("number") % len(weights)).cast("int")))


def water_fill(sizes, weights, share, most):
    """Targets by raising one level until the mix is full."""
    wanted, held = share * sum(sizes.values()), {}
    while True:
        free = [s for s in sizes if s not in held]
        level = (wanted - sum(held.values())) / (sum(weights[s] for s in free) or 1)
        above = [s for s in free if weights[s] * level > most * sizes[s]]
        if not above:
            return held | {s: weights[s] * level for s in free}
        held |= {s: most * sizes[s] for s in above}


@pytest.fixture(scope="module")
def mixed_rows():
    rng = random.Random(5)
    rows = [(k, " ".join(["word"] * rng.randint(0, 30)), rng.choice(["a", "a", "a", "b", "é", None, ""]), "x", "y") for k in range(400)]
    rows += [(None, "no id here", "b", "x", "y")] * 3 + [(900, None, "a", "x", "y"), (901, "\n\t ", "only blanks", "x", "y")]
    return rows + [(902, " long\n" * 3000, "z", "x", "y")]


def test_mix_meets_the_targets(spark, mixed_rows):
    docs = spark.createDataFrame(mixed_rows, DOCUMENTS).repartition(5)
    plan = mixing.plan_mix(docs, by_number(5, 2, 1)).collect()
    again = mixing.plan_mix(docs.repartition(2), by_number(5, 2, 1)).collect()
    assert sorted(map(str, plan)) == sorted(map(str, again))
    assert len(plan) == len(mixed_rows)
    sizes, source_of = collections.Counter(), {r[0]: r[2] for r in mixed_rows}
    for _, text, source, *_ in mixed_rows:
        sizes[source] += len((text or "").split())
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    targets = water_fill(sizes, {s: (5, 2, 1)[k % 3] for k, s in enumerate(order)}, 1.5, 2)
    taken = collections.Counter()
    for r in plan:
        source = source_of[r.doc_id]
        assert r.source_size == sizes[source]
        assert math.isclose(r.target, targets[source], abs_tol=1e-6)
        assert r.taken <= 2 * r["size"]
        taken[source] += r.taken
    for source in sizes:
        assert abs(taken[source] - targets[source]) <= (3 if source == "b" else 0.5)


def test_mixed_texts_hold_the_planned_words(spark, mixed_rows):
    docs = spark.createDataFrame(mixed_rows, DOCUMENTS)
    planned = {r.doc_id: r for r in mixing.plan_mix(docs, by_number(1, 1)).collect()}
    words, texts = collections.Counter(), {r[0]: r[1] for r in mixed_rows}
    for r in mixing.mix_documents(docs, by_number(1, 1)).collect():
        assert (texts[r.doc_id] or "").startswith(r.text or "")
        words[r.doc_id] += len((r.text or "").split())
    assert all(words[k] == r.taken for k, r in planned.items() if k is not None)


def test_mix_of_nothing_and_of_weightless_sources(spark, mixed_rows):
    docs = spark.createDataFrame(mixed_rows, DOCUMENTS)
    assert mixing.plan_mix(docs.limit(0), by_number(1)).count() == 0
    assert {r.taken for r in mixing.plan_mix(docs, by_number(0)).collect()} == {0}


# Whitening ------------------------------------------------------------------------------

VECTORS = "vec_id long, embedding array<float>, n string, component string"


def vector_rows(n, dimensions, seed=3, scale=1.0):
    rng = np.random.default_rng(seed)
    data = (rng.normal(size=(n, dimensions)) * scale * np.linspace(1, 3, dimensions) + rng.normal(size=(n, 1))).astype(np.float32)
    return [(k, row, "x", "y") for k, row in enumerate(data.tolist())]


@pytest.mark.parametrize("scale", [1.0, 3e7])
def test_whitening_equals_numpy(spark, scale):
    rows = vector_rows(300, 6, scale=scale)
    odd = [(900, None, "", ""), (901, [1.0] * 5 + [None], "", ""), (902, [float("nan")] * 6, "", ""),
           (903, [float("inf")] * 6, "", ""), (904, [], "", ""), (905, [1.0], "", "")]
    same = [(None, rows[0][1], "", ""), rows[1]]
    got = whitening.whiten(spark.createDataFrame(rows + odd + same, VECTORS).repartition(4), 4).collect()
    x = np.array([[math.floor(64 * v) + 1_000_000 for v in r[1]] for r in rows + same], object)
    n, sums = len(x), x.sum(axis=0)
    assert len(got) == 4 * n
    apart = n * x - sums
    covariance = (apart.T @ apart).astype(float) / n**3
    values, directions = np.linalg.eigh(covariance)
    values, directions = values[::-1], directions[:, ::-1]
    expected = (apart.astype(float) / n) @ directions / np.sqrt(values)
    place = {r[0]: k for k, r in enumerate(rows)} | {None: 0}
    sign = {}
    for r in got:
        k, c = place[r.vec_id], r.component - 1
        assert (r.n, int(r.deviation)) == (n, int((apart[k] ** 2).sum()))
        assert math.isclose(r.explained, values[c] / values.sum(), rel_tol=1e-9)
        assert abs(r.identity_error) < 1e-8
        if abs(expected[k, c]) > 1e-3:
            assert sign.setdefault(c, np.sign(r.whitened * expected[k, c])) == np.sign(r.whitened * expected[k, c])
        assert math.isclose(abs(r.whitened), abs(expected[k, c]), rel_tol=1e-6, abs_tol=1e-7)


def test_bit_planes_give_exact_products():
    for high in (1, 2, 100, 1 << 38):
        values = np.random.default_rng(high).integers(-high, high, (777, 5))
        sums, products = whitening.cross_products(values)
        exact = values.astype(object)
        assert (products == exact.T @ exact).all() and (sums == exact.sum(axis=0)).all()


def test_vectors_without_variance(spark):
    flat = whitening.whiten(spark.createDataFrame([(k, [1.0, 2.0 * (k % 2)], "", "") for k in range(4)], VECTORS)).collect()
    assert {(r.component, r.whitened) for r in flat if r.component == 2} == {(2, None)}
    assert {abs(round(r.whitened, 6)) for r in flat if r.component == 1} == {1.0}
    one = whitening.whiten(spark.createDataFrame([(1, [1.0, 2.0], "", "")], VECTORS)).collect()
    assert [(r.whitened, r.explained) for r in one] == [(None, 0.0)] * 2
    assert whitening.whiten(spark.createDataFrame([], VECTORS)).count() == 0


# Alignment ------------------------------------------------------------------------------


def brute_alignment(texts):
    """Per text (a ids, b ids, groups, links) from whole-text encoding and pairwise comparison."""
    first = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = SentencePieceProcessor(model_file=tokenizer("piece_bpe_32k.model"))
    byte_of = alignment.byte_level_bytes()
    out = []
    for text in texts:
        a = first.encode(" " + text, add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        bytes_a = [bytes(byte_of[c] for c in first.id_to_token(t)) for t in a]
        bytes_b = [bytes([int(second.id_to_piece(t)[3:-1], 16)]) if second.is_byte(t) else
                   second.id_to_piece(t).replace("▁", " ").encode() for t in b]
        if not text or not (b"".join(bytes_a) == b"".join(bytes_b) == (" " + text).encode()):
            out.append(([], [], [], []))
            continue
        ends_a, ends_b = (np.cumsum([len(x) for x in y]).tolist() for y in (bytes_a, bytes_b))
        groups, low = [], 0
        for end in sorted(set(ends_a) & set(ends_b)):
            groups.append(tuple([t for t, e in zip(ids, ends) if low < e <= end] for ids, ends in ((a, ends_a), (b, ends_b))))
            low = end
        links = [(s, t) for s, e, x in zip(a, ends_a, bytes_a) for t, f, y in zip(b, ends_b, bytes_b) if max(e - len(x), f - len(y)) < min(e, f)]
        out.append((a, b, groups, links))
    return out


def test_alignment_equals_brute_force(spark):
    rng = random.Random(8)
    signs = ["a", "the", " ", "  ", "\n", " \n", "Straße", "ber", "12345", "é", "<|endoftext|>", "<s>", "<0x41>", "日本", "🙂", ";\r", "\x1c", "\x00", "'s", "\t", "."]
    texts = [None, "", " ", "   ", "x ", "▁", "a▁b", "one two", "one two", " lead", "\nnew line \n\n  end  "]
    texts += ["".join(rng.choices(signs, k=rng.randint(1, 40))) for _ in range(400)] + ["many words " * 3000]
    rows = [(k, t, "", "", "") for k, t in enumerate(texts)]
    brute = brute_alignment(texts)
    held = collections.Counter(p for _, _, _, links in brute for p in set(links))
    best = collections.Counter()
    for (a, _), n in held.items():
        best[a] = max(best[a], n)
    files = tokenizer("byte_bpe_50k.json"), tokenizer("piece_bpe_32k.model")
    docs = spark.createDataFrame(rows, DOCUMENTS)
    got = alignment.align_tokenizers(docs.repartition(3), *files).collect()
    assert len(got) == len(texts)
    for r in got:
        a, b, groups, links = brute[r.doc_id]
        written = ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)
        assert (r.n_a, r.n_b, r.n_groups, r.n_links) == (len(a), len(b), len(groups), len(links)), texts[r.doc_id]
        assert r.groups_sha256 == (hashlib.sha256(written.encode()).hexdigest() if groups else "")
        assert (r.count_sum, r.n_best) == (sum(held[p] for p in links), sum(held[p] == best[p[0]] for p in links))
    assert alignment.align_tokenizers(docs.limit(0), *files).count() == 0
