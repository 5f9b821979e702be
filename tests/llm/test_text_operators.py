"""Text operators against brute force, on small made-up rows with nulls, ties and repeats."""

import collections
import hashlib
import os
import random
import re

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from ordertide.llm import chat, contamination, fingerprints, lines, packing, shards, substrings, tokens, toxicity, warc

SCHEMA = "doc_id long, text string, score string"
VOCABULARY = [a + b for a in ("ka", "lo", "mi", "ré", "su") for b in ("ber", "dan", "fis", "gor", "hul", "t.")]


def prose(seed, n):
    return " ".join(random.Random(seed).choices(VOCABULARY, k=n))


@pytest.fixture(scope="module")
def texts():
    shared = prose(99, 60)
    rows = [None, "", " \n\t ", "one", "one two", prose(1, 400), prose(1, 400), prose(2, 9000), "a  b \n\n c d <|endoftext|>"]
    rows += [prose(k, 80) + "\n" + shared + "\n" + prose(k + 50, 70) for k in range(3, 7)] + [prose(k, 120) for k in range(10, 30)]
    return list(enumerate(rows))


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "x") for i, t in texts], SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def nothing(docs):
    return docs.limit(0)


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_shards_are_balanced_and_gapless(docs, nothing, texts):
    places = collections.defaultdict(list)
    for r in shards.shard_documents(docs, 4).collect():
        places[r.shard].append(r.slot)
        assert r["size"] == len((texts[r.doc_id][1] or "").encode()) + 16
    assert sum(map(len, places.values())) == len(texts)
    assert max(map(len, places.values())) - min(map(len, places.values())) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in places.values())
    assert shards.shard_documents(nothing).count() == 0


def test_most_rows_stay_when_a_shard_is_added(spark):
    rows = spark.range(20000).withColumnRenamed("id", "key")
    before = {r.key: r.shard for r in shards.place_rows(rows, "key", 4, 32).collect()}
    after = {r.key: r.shard for r in shards.place_rows(rows, "key", 5, 32).collect()}
    assert sum(before[k] != after[k] for k in before) < 0.45 * len(before)


def test_quality_counts(docs, texts):
    for r in lines.judge_documents(docs).collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[r.doc_id][1] or "")
        seen = collections.Counter(zip(words, words[1:], words[2:]))
        repeated = {i + k for i in range(len(words) - 2) if seen[tuple(words[i : i + 3])] > 1 for k in range(3)}
        assert (r.n_words, r.n_repeat_words) == (len(words), len(repeated))
        assert r.base_failed == (len(words) < 50 or 2 * len(repeated) > len(words))


def test_bad_lines_lose_a_text(spark):
    good, menu = "This line is a full sentence with some words in it. " * 6, "Home | News | Sport\nLog in\n" * 30
    rows = spark.createDataFrame([(1, good, ""), (2, menu + good, "")], SCHEMA)
    assert {r.doc_id: r.kept for r in lines.clean_lines(rows).collect()} == {1: True, 2: False}


@pytest.mark.parametrize("line, good", [
    ("Il dit « oui », puis « non », et s'en alla.", True), ("यह एक पूरा वाक्य है।", True), ("هل هذا سؤال؟", True),
    ("یہ ایک جملہ ہے۔", True), ("Home › News › Sport.", False), ("no end", False),
])
def test_lines_of_prose_in_other_scripts_are_good(spark, line, good):
    assert lines.clean_lines(spark.createDataFrame([(1, line, "")], SCHEMA)).first().kept == good


@pytest.mark.parametrize("limits", [{}, {"part_words": 5}, {"part_words": 5, "most_terms": 3}])
def test_contamination_equals_brute_force(spark, docs, nothing, texts, limits):
    find = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+").findall
    items = [(1, prose(5, 30)), (2, "one"), (3, None), (4, "!!"), (None, prose(6, 20)), (10, prose(99, 20)), (10, prose(99, 20))]
    windows = collections.defaultdict(set)
    for item, text in items:
        words = find((text or "").encode().lower())
        size = min(13, len(words))
        for at in range(len(words) - size + 1 if size else 0):
            windows[tuple(words[at : at + size])].add(item)
    found = contamination.find_contamination(docs, spark.createDataFrame(items, "item_id long, text string"), **limits)
    assert found.count() == len(texts)
    for r in found.collect():
        words, hit, own = find((texts[r.doc_id][1] or "").encode().lower()), set(), set()
        for size in {len(w) for w in windows}:
            for at in range(len(words) - size + 1):
                if match := windows.get(tuple(words[at : at + size])):
                    hit |= set(range(at, at + size))
                    own |= {str(i) for i in match if i is not None}
        digest = hashlib.sha256(",".join(sorted(own)).encode()).hexdigest()
        assert (r.n_words, r.n_hit, r.n_items, r.items_sha256) == (len(words), len(hit), len(own), digest)
    assert contamination.find_contamination(nothing, spark.createDataFrame(items, "item_id long, text string")).count() == 0


@pytest.mark.parametrize("max_bits", [0, 1, 2])
@pytest.mark.parametrize("most_in_key", [1, 256])
def test_fingerprint_links_connect_all_near_pairs(spark, most_in_key, max_bits):
    rng = random.Random(3)
    marks = [rng.getrandbits(64) for _ in range(40)]
    marks += [m ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for m in marks for _ in range(5)] + [3, 7, 10, 11]
    signed = sorted({m - (1 << 64) * (m >> 63) for m in marks})
    table = fingerprints.pivot_table(spark.createDataFrame([(m,) for m in signed], "fingerprint long"))
    label = {m: m for m in signed}
    from_links = dict(label)
    pairs = [(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= max_bits]
    links = [(r.a, r.b) for r in fingerprints.near_pairs(table, max_bits, most_in_key).collect()]
    assert set(links) <= set(pairs)
    for labels, edges in ((label, pairs), (from_links, links)):
        changed = True
        while changed:
            changed = False
            for a, b in edges:
                low = min(labels[a], labels[b])
                changed |= labels[a] != low or labels[b] != low
                labels[a] = labels[b] = low
    assert label == from_links


def test_equal_and_wordless_texts_share_a_group(docs):
    groups = {r.doc_id: r.component_id for r in fingerprints.group_near_duplicates(docs).collect()}
    assert [groups[k] for k in (0, 1, 2, 5, 6)] == [0, 0, 0, 5, 5]
    assert groups[7] == 7


def test_shared_passages_are_cut_from_later_documents(docs, texts, nothing):
    passages = substrings.repeated_passages(docs).cache()
    assert {r.doc_id for r in passages.collect()} == {4 + 2, 10, 11, 12}
    shared, kept = prose(99, 60), 0
    for r in substrings.remove_passages(docs, passages).collect():
        kept += shared in (r.text or "")
        if r.doc_id not in (6, 10, 11, 12):
            assert r.text == texts[r.doc_id][1]
    assert kept == 1
    assert substrings.repeated_passages(nothing).count() == 0


def test_chunks_do_not_depend_on_the_place_among_other_texts(spark):
    from pyspark.sql import functions as F

    def chunks(rows):
        frame = spark.createDataFrame(rows, SCHEMA).coalesce(1)
        return {r.doc_id: (r.digests, r.starts, r.ends) for r in substrings.chunk_documents(frame, F.col("doc_id")).collect()}

    rows = [(k, prose(k, 90), "") for k in range(40)]
    alone = [chunks([r])[r[0]] for r in rows[:5]]
    assert [chunks(rows)[k] for k in range(5)] == alone


def test_one_of_many_rows_without_id_keeps_a_shared_opening(spark, scratch):
    opening = prose(300, 60)
    rows = [(None, opening + "\n" + prose(k, 40), 0) for k in (301, 302, 303, 303)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long")
    assert substrings.repeated_passages(docs).count() == 3
    cut = [r.text for r in corpus_pipeline.drop_repeated_passages(spark, docs, scratch).collect()]
    assert sum(opening in t for t in cut) == sum(prose(303, 40)[-200:] in t for t in cut) == 1


def test_stages_tell_rows_with_the_same_or_no_id_apart(spark, scratch):
    a, b, c, d, e, item = (prose(k, 90) for k in range(200, 206))
    rows = [(None, a), (None, b), (7, c), (7, d), (3, d), (None, d), (9, e), (None, item)]
    docs = spark.createDataFrame([(i, t, "") for i, t in rows], SCHEMA)
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, scratch)
    assert {(r.doc_id, r.text) for r in kept.collect()} == {(None, a), (None, b), (7, c), (3, d), (9, e), (None, item)}
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(scratch + "/benchmark.parquet")
    for rest in (kept, kept.drop(corpus_pipeline.ROW)):
        clean = corpus_pipeline.drop_contaminated(spark, rest, scratch)
        assert {(r.doc_id, r.text) for r in clean.collect()} == {(None, a), (None, b), (7, c), (3, d), (9, e)}


@pytest.mark.parametrize("name, spaces", [("word_bpe_49k.json", False), ("byte_bpe_50k.json", True)])
def test_plain_words_go_straight_to_the_vocabulary(name, spaces):
    whole, encoder = Tokenizer.from_file(tokenizer(name)), tokens.PieceEncoder(tokenizer(name), tokens.pack_ids, spaces)
    words = ["word", "naïve", "straße", "þýða", "œuvre", "Éclair", "e\u0301te", "don't", "'s", "x2", "a÷b", "日本"]
    words += [w + marks for w in words for marks in (".", "***", "$$$", "?!", "#1", "…")]
    seen = []

    class Watched:
        def encode_batch_fast(self, pieces, **options):
            seen.extend(pieces)
            return whole.encode_batch_fast(pieces, **options)

    encoder.tokenizer = Watched()
    for ids, word in zip(encoder.encode(words), words, strict=True):
        assert b"".join(ids) == tokens.pack_ids(whole.encode(word, add_special_tokens=False).ids), word
    assert not {"word", "naïve", "straße", "þýða", "word***", "naïve."} & set(seen) and "x2" in seen


def test_token_counts_and_pieces(docs, texts):
    whole = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    for r in tokens.count_tokens(docs, tokenizer("byte_bpe_50k.json")).collect():
        assert r.n_tokens == len(whole.encode(texts[r.doc_id][1] or "", add_special_tokens=False).ids)
    whole, sequences = Tokenizer.from_file(tokenizer("word_bpe_49k.json")), collections.defaultdict(list)
    lengths = collections.Counter()
    for r in packing.pack_documents(docs, tokenizer("word_bpe_49k.json"), 512).collect():
        sequences[r.sequence_id].append((r.offset, r.length))
        lengths[r.doc_id] += r.length
    assert lengths == {i: len(whole.encode(t or "", add_special_tokens=False).ids) + 1 for i, t in texts}
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 512


def best_fit_decreasing(lengths, capacity):
    """How many sequences it takes to put each piece, longest first, where it leaves the least room."""
    rooms = []
    for length in sorted(lengths, reverse=True):
        fitting = [room for room in rooms if room >= length]
        if fitting:
            rooms.remove(min(fitting))
        rooms.append((min(fitting) if fitting else capacity) - length)
    return len(rooms)


@pytest.mark.parametrize("low, high, n", [(1, 512, 700), (100, 260, 500), (165, 175, 300), (512, 512, 5), (1, 3, 400)])
def test_packing_needs_no_more_sequences_than_best_fit(low, high, n):
    lengths = [random.Random(n + k).randint(low, high) for k in range(n)]
    plan = packing.plan_sequences(collections.Counter(lengths), 512)
    assert all(sum(k * m for k, m in content.items()) <= 512 for content, _ in plan)
    packed = collections.Counter()
    for content, copies in plan:
        packed.update({k: m * copies for k, m in content.items()})
    assert packed == collections.Counter(lengths)
    assert sum(copies for _, copies in plan) <= best_fit_decreasing(lengths, 512)


def test_white_space_around_special_strings_is_counted_as_in_whole_texts(spark):
    # Made-up joined texts.
    rows = ["a\n\n<|endoftext|>b", "a  <|endoftext|>  b", "<|endoftext|><|endoftext|>\n\n", " \n <|endoftext|>\n\n\nc. <|endoftext", "x <|endoftext|>."]
    whole = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    docs = spark.createDataFrame([(i, t, "") for i, t in enumerate(rows)], SCHEMA)
    counts = {r.doc_id: r.n_tokens for r in tokens.count_tokens(docs, tokenizer("byte_bpe_50k.json")).collect()}
    assert counts == {i: len(whole.encode(t, add_special_tokens=False).ids) for i, t in enumerate(rows)}


def test_conversations_read_back(spark):
    # Made-up chat turns, some with control strings.
    rows = [(1, 1, "assistant", " <|endoftext|>\\| <| x\n"), (1, 0, "user", "\n é 😀"), (1, 2, "assistant", None),
            (2, 0, None, "<\\|"), (2, 0, None, "<\\|"), (None, 0, "assistant", "hi")]
    formatted = chat.format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"),
                                          tokenizer("byte_bpe_50k.json"))
    got = {r.conv_id: r for r in chat.summarize_formatted(formatted).collect()}
    learnt = " <|endoftext|>\\| <| x\n"
    assert (got[1].loss_chars, got[1].loss_sha256) == (len(learnt), hashlib.sha256(learnt.encode()).hexdigest())
    assert (got[2].n_turns, got[2].loss_chars, got[None].loss_chars) == (2, 0, 2)
    assert {r.conv_id: chat.read_turns(r.formatted) for r in formatted.collect()}[2] == [("", "<\\|")] * 2


def test_archives_read_back(spark):
    page = "<html>" + "é" * 100
    rows = [(3, "http://b.example/x", page), (1, "http://www.a.example/", page), (2, None, "short"), (4, "bad\r\nurl", None), (5, "", "short")]
    got = {r.page_id: r for r in warc.archive_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    for page_id, _, html in rows:
        payload = (html or "").encode()
        assert (got[page_id].payload_bytes, got[page_id].payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
    assert [(k, r.refers_to) for k, r in got.items() if r.record_type == "revisit"] == [(3, 1)]
    assert warc.archive_pages(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_loser_tree_merges_like_sorting():
    rng = random.Random(5)
    for k in range(9):
        runs = [sorted(rng.choices(range(30), k=rng.randrange(9))) for _ in range(k)]
        assert list(warc.merge_runs(runs, lambda x: x)) == sorted(sum(runs, []))


def test_toxicity_is_learned_from_confirmed_and_unlabelled_texts(spark):
    # Made-up marker word for toxic texts.
    rows = [(k, prose(k, 60) + (" vilegrub " + prose(k, 5) if k % 5 == 0 else ""), "") for k in range(900)] + [(900, None, "")]
    docs = spark.createDataFrame(rows, SCHEMA)
    labels = spark.createDataFrame([(k, int(k % 5 == 0)) for k in range(900)], "doc_id long, toxic int")
    scored = {r.doc_id: r for r in toxicity.score_documents(docs, labels).collect()}
    held_out = [r for r in scored.values() if r.held_out and r.doc_id < 900]
    assert sum(r.predicted == (r.doc_id % 5 == 0) for r in held_out) > 0.95 * len(held_out)
    assert 0 <= scored[900].score < 0.5


def test_whole_pipeline_keeps_clean_documents_and_packs_them(spark, scratch):
    # Made-up marker word for toxic texts.
    toxic = {k for k in range(600) if k % 5 == 0}
    rows = [(k, prose(k, 60) + (" vilegrub " + prose(k, 5) if k in toxic else ""), "") for k in range(600)]
    rows += [(600, rows[1][1], ""), (601, None, ""), (602, prose(700, 30), "")]
    spark.createDataFrame(rows, SCHEMA).selectExpr("*", "cast(length(text) as long) n_chars").write.parquet(scratch + "/documents.parquet")
    spark.createDataFrame([(k, int(k in toxic)) for k in range(600)], "doc_id long, toxic int").write.parquet(scratch + "/labels.parquet")
    spark.createDataFrame([(1, prose(700, 30))], "item_id long, text string").write.parquet(scratch + "/benchmark.parquet")
    packed = corpus_pipeline.run(spark, scratch).collect()
    kept, clean = {r.doc_id for r in packed}, set(range(600)) - toxic
    assert len(clean - kept) < 0.02 * len(clean) and len(toxic & kept) < 0.05 * len(toxic)
    assert 601 in kept and not {600, 602} & kept
    used = collections.Counter()
    for r in packed:
        used[r.sequence_id] += r.length
    assert max(used.values()) <= 4096
