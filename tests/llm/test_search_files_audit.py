"""Ranked search, token files and the filter audit against plain Python on small made-up texts."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter
from itertools import permutations

import pytest
import zstandard
from pyspark.sql import functions as F

from ledgerframe.llm import filter_audit, item_search, token_files
from ledgerframe.llm.filter_audit import audit_orders, count_failures
from ledgerframe.llm.item_search import rank_documents
from ledgerframe.llm.token_files import read_token_files, write_token_files

TABLE = "doc_id long, text string, rank string, score string"


def made_up_texts(seed: int) -> list[tuple]:
    """Random words in odd letters with copies, nulls, empty texts and many ties."""
    rng = random.Random(seed)
    words = ["Alpha", "beta", "GAMMA", "é", "Éa", "x1", "42", "中文", "the", "of"]
    texts: list[str | None] = [None, "", "--- ...", "the"] + ["same beta text"] * 12
    texts += [rng.choice([" ", "-", "\n"]).join(rng.choices(words, k=rng.randint(1, 40))) for _ in range(60)]
    keys = rng.sample(range(-100, 1000), len(texts))
    return [(key, text, "other", "column") for key, text in zip(keys, texts)]


def brute_ranks(docs: list[tuple], items: list[tuple], k: int) -> list[tuple]:
    lower = str.maketrans({chr(code): chr(code + 32) for code in range(65, 91)})

    def count(text):
        return Counter(term.translate(lower) for term in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or ""))

    counts = [(key, count(text)) for key, text, *_ in docs]
    n, total = sum(bool(c) for _, c in counts), sum(sum(c.values()) for _, c in counts)
    holding, found = Counter(term for _, c in counts for term in c), []
    for item, text in items:
        scores = []
        for key, c in counts:
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * holding[t] + 1)))
                        * (10**9 * c[t] // (1000 * c[t] + 8 * (10 + 90 * sum(c.values()) * n // total))) for t in count(text) if t in c)
            scores += [(-score, key)] if score else []
        found += [(item, rank, key, -score) for rank, (score, key) in enumerate(sorted(scores)[:k], 1)]
    return found


@pytest.mark.parametrize("block_bytes", [1 << 20, 40])
def test_ranked_documents(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(item_search, "_SLICE", 20)
    items = [(1, "ALPHA é beta"), (2, "same text the"), (3, "nothing matches"), (4, None), (5, "42 中文 the the"), (5, "42 中文 the the")]
    docs = made_up_texts(1)
    found = rank_documents(spark.createDataFrame(docs, TABLE).repartition(5), spark.createDataFrame(items, "item_id long, text string"),
                           k=5, block_bytes=block_bytes)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert Counter(map(tuple, found.collect())) == Counter(brute_ranks(docs, items, 5))


def test_documents_without_a_key_rank_last(spark):
    docs = spark.createDataFrame([(None, "a b"), (7, "a b"), (7, "a b")], "doc_id long, text string")
    found = rank_documents(docs, spark.createDataFrame([("i", "b")], "item_id string, text string"))
    assert [r.doc_id for r in found.orderBy("rank").collect()] == [7, 7, None]


def test_token_files_give_back_every_document(spark, scratch, monkeypatch):
    from tokenizers import Tokenizer

    monkeypatch.setattr(token_files, "_FRAME_BYTES", 64)  # most documents take several frames
    docs, folder = made_up_texts(2), f"{scratch}/tokens"
    write_token_files(spark.createDataFrame(docs, TABLE).repartition(3), folder, end_id=5)
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    expected, start = {}, 0
    for key, text, *_ in sorted(docs):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 5]
        expected[key] = (start, b"".join(i.to_bytes(4, "little") for i in ids))
        start += len(ids)
    assert {r.doc_id: (r.start, bytes(r.token_ids)) for r in read_token_files(spark, folder).collect()} == expected
    wanted = [docs[0][0], docs[9][0], 5000]
    assert {r.doc_id: (r.start, bytes(r.token_ids)) for r in read_token_files(spark, folder, wanted).collect()} == \
        {key: expected[key] for key in wanted[:2]}

    # Every file is also an ordinary Zstandard file that holds the identifiers of its documents in order.
    names = [r.name for r in spark.read.parquet(f"{folder}/files").orderBy("part").collect()]
    plain = b""
    for name in names:
        with open(f"{folder}/data/{name}", "rb") as file:
            plain += zstandard.ZstdDecompressor().stream_reader(file, read_across_frames=True).read()
    assert plain == b"".join(ids for _, ids in sorted(expected.values()))


def test_only_the_frames_of_wanted_documents_are_read():
    import numpy as np
    import pyarrow as pa

    sink = pa.BufferOutputStream()
    ids = {key: random.Random(key).randbytes(4000) for key in range(50)}
    token_files.write_documents(sink, ids.items(), pa.int64())
    data = bytearray(sink.getvalue().to_pybytes())
    data[5000] ^= 1  # a made-up fault in the second document
    file = token_files.TokenFile(pa.BufferReader(bytes(data)))
    assert list(file.documents(np.array([0, 3, 49]))) == [ids[0], ids[3], ids[49]]
    with pytest.raises(zstandard.ZstdError):
        list(file.documents(np.array([1])))


def test_filter_orders_as_files_arrive(spark, scratch, monkeypatch):
    monkeypatch.setattr(filter_audit, "_SLICE", 50)
    rng = random.Random(3)
    pieces = ["word ", "Word ", "w%d ", "A$ ", "é\t", "other\n"]
    texts = [None, "", "", *("".join((rng.choice(pieces).replace("%d", str(rng.randrange(400)))) for _ in range(rng.choice([20, 250, 300])))
                             for _ in range(25))]
    texts += ["".join(f"w{i} " for i in range(210))] * 3
    rows = [(key, text, rng.choice(["en", "de", None]), rng.choice([0, 1, None]), rng.choice([0, 1]))
            for key, text in enumerate(rng.choices(texts, k=120))]
    labels = spark.createDataFrame([(key, good or 0, toxic) for key, *_, good, toxic in rows if key % 2], "doc_id long, good int, toxic int")

    # The later files hold the smaller identifiers, so earlier counts have to be taken back.
    landing, counters = f"{scratch}/landing", None
    for part in (range(80, 120), range(40, 80), range(40)):
        spark.createDataFrame([rows[key][:3] for key in part], "doc_id long, text string, part string").coalesce(2).write.mode("append").parquet(landing)
        stream = spark.readStream.schema("doc_id long, text string, part string").option("maxFilesPerTrigger", 1).parquet(landing)
        counters = count_failures(stream, labels, f"{scratch}/audit", state_groups=3)

    first: dict[str, int] = {}
    for key, text, *_ in rows:
        first.setdefault(text or "", key)
    failing: dict[str, list] = {}
    for key, text, part, good, toxic in rows:
        text, words = text or "", re.findall(r"[^\x20\x09-\x0D]+", text or "")
        fails = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
                 "D": bool(re.search(r"[#$%&*|]", text)), "E": first[text] < key}
        failing.setdefault(part or "", []).append(({f for f in fails if fails[f]}, key % 2 * (good or 0), key % 2 * toxic))
    expected, shares = {}, Counter()
    for part, documents in failing.items():
        for order in permutations("ABCDE"):
            for step, own in enumerate(order, 1):
                before = set(order[:step - 1])
                removed = [d for d in documents if own in d[0] and not d[0] & before]
                shares[part, own] += len(removed)
                expected[part, "".join(order), step] = (
                    sum(not d[0] & {*before, own} for d in documents), len(removed), sum(own in d[0] and bool(d[0] & before) for d in documents),
                    sum(d[0] == {own} for d in documents), sum(d[1] for d in removed), sum(d[2] for d in removed))
    found = {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in audit_orders(counters).collect()}
    assert found == {place: (*counts, shares[place[0], place[1][place[2] - 1]]) for place, counts in expected.items()}


def test_empty_tables(spark, scratch):
    docs = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert rank_documents(docs, items).count() == 0 and rank_documents(items.withColumnRenamed("item_id", "doc_id"), items.limit(0)).count() == 0
    write_token_files(docs, f"{scratch}/tokens")
    assert read_token_files(spark, f"{scratch}/tokens").count() == 0
    docs.withColumn("part", F.lit("")).write.parquet(f"{scratch}/docs")
    stream = spark.readStream.schema("doc_id long, text string, part string").parquet(f"{scratch}/docs")
    labels = spark.createDataFrame([], "doc_id long, good int, toxic int")
    assert audit_orders(count_failures(stream, labels, f"{scratch}/audit")).count() == 0
