"""Text operators against brute force, exact round trips and held-out accuracy, on texts made up here."""

import base64
import os
import random
import re
import tracemalloc
import zlib
from array import array
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from tastemill.llm import byte_bpe, chat_format, embedding_dedup, language_id, license_scan, line_dedup, ngram_jaccard, packing, piece_counts, quality_rules, workers

TOKENIZERS = Path(os.environ["TOKENIZER_DIR"])
ODD = [None, "", " \n\t ", "a", "a b", "Ünï cödé 中文 😀", "x" * 5000, "word " * 3000, "a a a a\na a a a\n\nb"]


def made_up_texts(count, seed=7):
    """Random short texts, many of them near copies of earlier ones."""
    rng, texts = random.Random(seed), list(ODD)
    words = [f"w{i}" for i in range(40)]
    while len(texts) < count:
        if len(texts) % 3 and len(texts) > 20:
            copy = (texts[rng.randrange(9, len(texts))] or "a").split()
            for _ in range(rng.randint(0, 3)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy))
        else:
            texts.append(" ".join(rng.choice(words) for _ in range(rng.choice([3, 12, 35, 90]))))
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    """Documents with extra columns whose names operators use themselves."""
    rows = [(i, text, "en", i, "kept") for i, text in enumerate(made_up_texts(150))]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, words int, quality string").repartition(4).cache()


def by_id(df):
    return {row["doc_id"]: row for row in df.collect()}


def texts_of(docs):
    return {k: row["text"] for k, row in by_id(docs).items()}


def test_byte_bpe_equals_applying_all_merges(spark, docs):
    import tiktoken

    path = TOKENIZERS / "byte_bpe_multi_50k.tiktoken"
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, path.read_bytes().splitlines())}
    known = tiktoken.Encoding("known", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    bpe = byte_bpe.ByteBpe(spark, str(path))
    found = docs.select("doc_id", "text", bpe.encode("text").alias("ids"))
    for row in found.withColumn("back", bpe.decode("ids")).collect():
        assert row["ids"] == known.encode_ordinary(row["text"] or "")
        assert bytes(row["back"]).decode() == (row["text"] or "")


def test_piece_counts_equal_greedy_matching():
    rng = random.Random(1)
    pieces = {"▁", "▁a", "▁ab", "a", "b", "ab", "abc", "bcd", "c", "ccc"}
    counter = piece_counts.PieceCounter(pieces)

    def greedy(rest):
        count = 0
        while rest:
            size = max((n for n in range(1, 5) if rest[:n] in pieces), default=0)
            if not size:
                return 1
            count, rest = count + 1, rest[size:]
        return count

    for _ in range(3000):
        word = "".join(rng.choice("abcd") for _ in range(rng.randint(1, 12)))
        assert counter[word] == greedy("▁" + word)


def test_words_have_the_ids_that_the_tokenizer_gives_whole_texts(monkeypatch):
    import pyarrow as pa

    monkeypatch.setattr(packing, "KEPT_WORDS", 500)
    path, rng = TOKENIZERS / "word_bpe_49k.json", random.Random(6)
    encoder, known = packing.WordEncoder(path.read_text("utf-8")), packing.Tokenizer.from_file(str(path))
    known.encode_special_tokens = True
    parts = [*"abcXYZéİßΣςñ中1²'.,!-<|> \n\t\u00a0\u0085\u2028", "e\u0301", "\u0301", "A\u030a", "\u212a", "\u1100\u1161", "'s", "'RE", " the", " Word", "<|endoftext|>", "😀"]
    for size in (3, 12, 60):
        texts = ["".join(rng.choices(parts, k=rng.randint(0, size))) for _ in range(600)]
        assert [x.tolist() for x in encoder.encode(pa.array(texts))] == [known.encode(x, add_special_tokens=False).ids for x in texts]


def test_packing_keeps_every_token_in_gapless_sequences(docs):
    from tokenizers import Tokenizer

    path = str(TOKENIZERS / "word_bpe_49k.json")
    pieces = packing.token_pieces(docs, path, capacity=256)
    rows = packing.pack(pieces, ["doc_id", "piece"], capacity=256, open_sequences=3).collect()
    known, texts = Tokenizer.from_file(path), texts_of(docs)
    for key, text in texts.items():
        own = sorted((r for r in rows if r["doc_id"] == key), key=lambda r: r["piece"])
        ids = array("I", known.encode(text or "", add_special_tokens=False).ids + [1]).tobytes()
        assert zlib.crc32(b"".join(bytes(r["ids"]) for r in own)) == zlib.crc32(ids)
    sequences = {}
    for row in sorted(rows, key=lambda r: r["offset"]):
        assert sequences.get(row["sequence_id"], 0) == row["offset"]
        sequences[row["sequence_id"]] = row["offset"] + row["length"]
    assert max(sequences.values()) <= 256
    assert len(sequences) <= 1.1 * sum(r["length"] for r in rows) / 256 + 4


def test_quality_counts_equal_brute_force(docs):
    found = quality_rules.assess(docs.drop("quality"))
    for key, row in by_id(found).items():
        words = re.findall(r"[^\x20\x09-\x0D]+", row["text"] or "")
        windows = list(zip(words, words[1:], words[2:]))
        counts = Counter(windows)
        repeated = {i + k for i, window in enumerate(windows) if counts[window] > 1 for k in range(3)}
        lines = [line for line in (row["text"] or "").split("\n") if line.strip(" \t\r\x0b\x0c")]
        quality = row["quality"]
        assert (quality["n_words"], quality["n_repeat_words"], quality["n_dup_lines"]) == (len(words), len(repeated), len(lines) - len(set(lines)))
    assert quality_rules.good_documents(docs).columns == docs.columns


def test_languages_of_texts_that_were_not_learnt(spark):
    rng = random.Random(3)
    syllables = {"x1": ["ka", "lo", "mi", "ru"], "x2": ["sch", "ung", "keit", "er"], "x3": ["eau", "que", "tion", "é"]}
    make = lambda lang: " ".join("".join(rng.choice(syllables[lang]) for _ in range(3)) for _ in range(20))
    rows = [(make(lang), lang) for lang in syllables for _ in range(40)]
    prototypes = language_id.learn(spark.createDataFrame([*rows, (None, "x1"), ("none", None)], "text string, lang string"))
    new = spark.createDataFrame([(make(lang), lang) for lang in syllables for _ in range(20)] + [(None, "und"), ("12 !", "und")], "text string, lang string")
    found = new.select("lang", language_id.language(prototypes).alias("found")).collect()
    assert all(row["found"]["lang"] == row["lang"] and 0 <= row["found"]["score"] <= 1 for row in found)


def test_texts_in_other_languages_go(spark):
    # Languages made up for this test: two are labelled, and each other text has letters of its own choice.
    rng = random.Random(4)
    make = lambda syllables: " ".join("".join(rng.choice(syllables) for _ in range(3)) for _ in range(30))
    known = [(i, make(["ka", "lo", "mi", "ru"] if i % 2 else ["sche", "ung", "keit", "er"]), f"x{i % 2}") for i in range(80)]
    other = [(100 + i, make(["".join(rng.choice("bdfjpqvwxyz") + rng.choice("aeiou")) for _ in range(5)]), None) for i in range(40)]
    docs = spark.createDataFrame(known + other, "doc_id long, text string, lang string")
    assert sorted(by_id(language_id.documents_in_known_language(docs))) == [i for i, _, _ in known]


def test_license_notices_need_their_mandatory_phrase(spark):
    notice = license_scan.NOTICES[0].text
    rows = [(1, f"x {notice} y"), (2, notice.replace("free of charge", "for a fee")), (3, "CC BY, and the MIT\nLicense"), (4, None), (5, "the license of mit")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = by_id(license_scan.scan(docs, license_scan.word_rarity(docs)))
    assert {k: [x["label"] for x in row["license"]["notices"]] for k, row in found.items()} == {1: ["mit"], 2: [], 3: [], 4: [], 5: []}
    assert [(x["at"], x["label"]) for x in found[3]["license"]["places"]] == [(0, "cc-by"), (4, "mit")]


def test_chat_branches_are_read_back_unchanged(spark):
    # Messages made up for this test; some hold control strings, and two reply to each other.
    said = "q <|end|> \\ <\\|end|> </s>[INST]"
    rows = [("a", 1, None, "user", said, 1.0), ("a", 2, 1, "assistant", "x", 5.0), ("a", 3, 1, "assistant", "y", 7.0), ("a", 4, 2, "us\ner", None, 9.0), ("a", 5, 6, "user", "", 9.0), ("a", 6, 5, "user", "", 9.0)]
    paths = chat_format.best_paths(spark.createDataFrame(rows, "tree string, node int, parent int, role string, text string, score double"))
    chat = chat_format.format_paths(paths).withColumn("turns", chat_format.read_turns(chat_format.formatted())).first()
    assert [tuple(turn) for turn in chat["turns"]] == [("user", said), ("assistant", "x"), ("us\ner", "")]
    assert [part["text"] for part in chat["parts"] if part["loss"]] == ["x"]


def test_messages_without_a_conversation_are_one(spark):
    # Messages made up for this test.
    rows = [(None, 2, "assistant", "b"), (None, 1, "user", "a"), ("c", 1, "user", "a"), (None, 3, "user", "d")]
    found = chat_format.conversations_formatted(spark.createDataFrame(rows, "conv_id string, turn int, role string, text string"))
    assert {row["conv_id"]: (row["n_turns"], row["loss_chars"]) for row in found.collect()} == {None: (3, 1), "c": (1, 0)}


def linked_groups(keys, linked):
    """The smallest key that links lead to, by comparing all pairs."""
    group = {key: key for key in keys}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            least = min(group[a], group[b])
            changed |= group[a] != least or group[b] != least
            group[a] = group[b] = least
    return group


@pytest.mark.parametrize("region, signatures", [(3000, 1_000_000), (12, 500)])
def test_similar_groups_equal_all_pairs(docs, monkeypatch, region, signatures):
    monkeypatch.setattr(ngram_jaccard, "REGION_DOCUMENTS", region)
    monkeypatch.setattr(ngram_jaccard, "RANGE_SIGNATURES", signatures)
    sets = {}
    for key, text in texts_of(docs).items():
        words = (text or "").encode().lower().split()
        sets[key] = {tuple(words[i : i + 3]) for i in range(len(words) - 2)} or ({tuple(words)} if words else set())
    linked = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    found = {k: (row["n_shingles"], row["component_id"]) for k, row in by_id(ngram_jaccard.similar_groups(docs, similarity=0.8)).items()}
    assert found == {key: (len(sets[key]), group) for key, group in linked_groups(sets, linked).items()}


def test_a_dense_group_takes_little_memory():
    # Made-up sets that are all near copies of one: a million similar pairs.
    rng = np.random.default_rng(3)
    first = np.unique(rng.integers(1, 2**63, 100, np.uint64))
    sets = [np.unique(np.append(np.delete(first, rng.integers(0, 100, 3)), rng.integers(1, 2**63, 3, np.uint64))) for _ in range(1500)]
    tracemalloc.start()
    links = ngram_jaccard._linking(sets, 0.8)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert set(linked_groups(range(1500), links).values()) == {0} and len(links) == 1499
    assert peak < 5 * 4 * 1500**2  # a few matrices of all pairs, in single precision


def test_workers_keep_no_memory_after_a_task():
    def held():
        return sum(int(x) for x in re.findall(r"\nPss_Anon:\s+(\d+)", Path("/proc/self/smaps_rollup").read_text())) // 1024

    def task(batches):
        for batch in batches:
            blocks = [b"x" * 60_000 for _ in range(4000)]  # 240 MB, which the last block keeps from being given back
            last.append(blocks.pop())
            yield batch

    last, before = [], held()
    assert list(workers.frees_memory(task)(iter([1, 2]))) == [1, 2]
    assert held() - before < 60


def test_rows_without_id_and_repeated_rows(spark):
    text = " ".join(f"w{i}" for i in range(30))
    rows = [("a", None, text), ("a", None, text), ("b", 1, text), ("b", 1, text), ("c", 2, text), ("d", 3, "other words")]
    found = ngram_jaccard.one_of_each_group(spark.createDataFrame(rows, "source string, doc_id long, text string"))
    assert found.columns == ["source", "doc_id", "text"]
    assert Counter(map(tuple, found.collect())) == Counter([rows[0], rows[1], rows[2], rows[5]])


def test_passages_stay_in_the_first_document(spark):
    line = lambda i: " ".join(f"w{i}x{j}" for j in range(12))
    passage = "\n".join(map(line, range(4)))
    rows = [(1, f"a\n{passage}\nb"), (2, f"c\n\n{passage}\nd"), (3, line(0)), (4, None), (5, passage), (6, "\n".join(map(line, (3, 2, 1, 0))))]
    found = by_id(line_dedup.without_repeats(spark.createDataFrame(rows, "doc_id long, text string")))
    assert {k: row["text"] for k, row in found.items()} == dict(rows) | {2: "c\n\nd", 5: ""}


def test_no_passage_of_an_earlier_document_stays(spark):
    # Lines made up for this test.
    line = lambda name, words=26: " ".join(f"{name}{j}" for j in range(words))
    a, b, c, d, short = line("a"), line("b"), line("c"), line("d"), line("s", 3)
    rows = [
        (1, [a]), (2, [b]), (3, ["x", a, b]), (4, ["y", a, b]),  # each line has an earlier holder without the passage
        (5, [c, d, "z", d, a]), (6, [d, a, "u", c, d]),  # two passages in the other order
        (7, [c, d, "v", c, d]), (8, [d, "t", c, d]),  # held twice, and after one of its lines
        (9, [line("e", 40), short]), (10, ["w", line("e", 40), short]),  # a short last line
    ]
    docs = spark.createDataFrame([(i, "\n".join(lines)) for i, lines in rows], "doc_id long, text string")
    left = {k: row["text"].split("\n") for k, row in by_id(line_dedup.without_repeats(docs)).items()}
    assert left == dict(rows) | {4: ["y"], 6: ["u"], 7: ["v"], 8: [d, "t"], 10: ["w"]}


def test_removed_lines_equal_all_common_runs(spark):
    rng = random.Random(11)
    lines = [" ".join([f"l{i}"] * rng.choice([1, 2, 5, 9])) for i in range(6)] + [""]
    texts = {i: [rng.choice(lines) for _ in range(rng.randint(0, 14))] for i in range(60)}
    expected, held = {}, set()
    for key, text in texts.items():
        full = [i for i, line in enumerate(text) if line]
        runs = [full[i:j] for i in range(len(full)) for j in range(i + 1, len(full) + 1)]
        runs = {tuple(run): tuple(text[i] for i in run) for run in runs if sum(len(text[i].split()) for i in run) >= 10}
        expected[key] = sorted({i for run, content in runs.items() if content in held for i in run})
        held |= set(runs.values())
    docs = spark.createDataFrame([(i, "\n".join(text)) for i, text in texts.items()], "doc_id long, text string").repartition(4)
    assert {k: row["removed"] for k, row in by_id(line_dedup.without_repeats(docs, least_words=10)).items()} == expected


def test_links_do_not_depend_on_the_order_of_rows():
    import numpy as np
    import pandas as pd

    rng = np.random.default_rng(2)
    centres = rng.normal(size=(40, 64))
    vectors = np.concatenate([centres + rng.normal(size=centres.shape) * 0.08 for _ in range(5)])
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    names = embedding_dedup.buckets(units)
    found, frames = np.zeros(len(units), int), []
    for bucket in np.unique(names):
        ids = rng.permutation(np.flatnonzero((names == bucket).any(axis=1)))
        columns = {"vec_id": ids, "copies": 1, "unit": [units[i].tobytes() for i in ids], "buckets": [names[i] for i in ids]}
        frames.append(pd.DataFrame(columns | {"label": 0, "length": 512, "bucket": bucket, "block": 0, "first_block": 0, "second_block": 0}))
    rows = pd.concat(frames, ignore_index=True)
    for links in embedding_dedup._compare_all((rows.iloc[low : low + 50] for low in range(0, len(rows), 50)), 0.98):  # buckets cross the borders
        np.add.at(found, links["vec_id"], links["links"])
    meet = (names[:, None, :, None] == names[None, :, None, :]).any(axis=(2, 3))
    assert found.tolist() == ((units @ units.T >= 0.98) & meet & ~np.eye(len(units), dtype=bool)).sum(axis=1).tolist()
    assert found.any()


def test_linked_vectors_equal_all_pairs(spark, monkeypatch):
    import numpy as np

    rng = np.random.default_rng(5)
    centres = rng.normal(size=(12, 16))
    vectors = [c + rng.normal(size=16) * 0.06 for c in centres for _ in range(15)]
    rows = [(i, [float(x) for x in v], i % 2) for i, v in enumerate(vectors)]
    rows += [(900, rows[0][1], 0), (901, rows[0][1], None), (902, [0.0] * 16, 0), (903, None, 0), (904, [float("nan")] * 16, 0), (905, [None, 1.0], 0), (906, [], 0)]
    monkeypatch.setattr(embedding_dedup, "BLOCK_VECTORS", 4)
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    unit = {i: np.array(v) / np.linalg.norm(v) for i, v, label in rows if label is not None and (i < 900 or i == 900)}
    label = {i: x for i, _, x in rows}
    linked = [(a, b) for a in unit for b in unit if a < b and label[a] == label[b] and unit[a] @ unit[b] >= 0.98]
    degree = Counter(x for pair in linked for x in pair)
    found = {r["vec_id"]: r for r in embedding_dedup.linked_vectors(df).collect()}
    assert all(found[i]["n_links"] <= degree[i] for i in label)
    assert sum(r["n_links"] for r in found.values()) >= 0.98 * 2 * len(linked)
    assert {i: found[i]["component_id"] for i in label} == linked_groups(label, linked)


def test_vectors_of_different_lengths_are_not_linked(spark):
    rows = [(i, [1.0] * (3 + i % 2) + [0.001 * i], 0) for i in range(8)]
    found = embedding_dedup.linked_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    assert {(r["vec_id"], r["n_links"], r["component_id"]) for r in found} == {(i, 3, i % 2) for i in range(8)}


def test_pairs_at_the_least_cosine_meet_in_a_bucket():
    import numpy as np

    rng = np.random.default_rng(4)
    first, other = rng.normal(size=(2, 5000, 64))
    first /= np.linalg.norm(first, axis=1, keepdims=True)
    other -= (other * first).sum(axis=1, keepdims=True) * first
    other /= np.linalg.norm(other, axis=1, keepdims=True)
    second = 0.98 * first + np.sqrt(1 - 0.98**2) * other
    meet = (embedding_dedup.buckets(first)[:, :, None] == embedding_dedup.buckets(second)[:, None, :]).any(axis=(1, 2))
    assert meet.mean() >= 0.999


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert quality_rules.good_documents(docs).count() == 0
    assert language_id.documents_in_known_language(docs).count() == 0
    assert line_dedup.documents_with_own_lines(docs).count() == 0
    assert ngram_jaccard.one_of_each_group(docs).count() == 0
    assert packing.documents_packed(docs).count() == 0
    assert embedding_dedup.linked_vectors(docs.select(F.col("doc_id").alias("vec_id"), F.lit(1).alias("label"), F.array(F.lit(1.0)).alias("embedding"))).count() == 0
