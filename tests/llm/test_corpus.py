"""Each corpus operator against a brute-force version or an exact round trip, on small made-up rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from fleetlens.llm import bpe, chat, exact_duplicates, licenses, main_text, near_duplicates, nearest, packing, secrets, toxicity
from fleetlens.llm.jobs import vocabulary

WORDS = "the of and thing er tion ou re 12 x, — é 中文 == <|endoftext|> don't\n".split(" ")
FORM = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up texts: random ones, exact and near copies, null, empty, blank and very long ones."""
    rng = random.Random(3)
    base = [" ".join(rng.choices("abcdefghijklmnopqrst", k=60)) for _ in range(12)]
    texts = [*base, base[0], base[0].replace(" ", "\n"), *[b + " z" for b in base[:6]], *[b[:100] + " y y " + b[104:] for b in base], None, None, "", " \t ", "one two",
             "One two", "Long " * 40_000, "All rights reserved. " + base[3], "x AKIA" + "A1" * 8 + " password: hunter2hunter2 " + "0af3" * 9]
    texts += [" ".join(rng.choices(WORDS, k=rng.randint(0, 40))) for _ in range(60)]
    return spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in enumerate(texts)], FORM)


def by_id(frame, *columns):
    return {r.doc_id: tuple(r[c] for c in columns) for r in frame.collect()}


def test_bpe_equals_the_library(docs):
    library = Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    got = by_id(bpe.round_trip(docs, vocabulary("byte_bpe_50k.json")), "n_tokens", "ids_sha256", "decoded_sha256")
    for row in docs.collect():
        ids = library.encode(row.text or "", add_special_tokens=False).ids
        digests = [hashlib.sha256(x.encode()).hexdigest() for x in (",".join(map(str, ids)), row.text or "")]
        assert got[row.doc_id] == (len(ids), *digests)


def test_bpe_of_very_long_words():
    path = vocabulary("byte_bpe_50k.json")
    with open(path, encoding="utf-8") as f:
        encoder, library = bpe.ByteBpe(f.read()), Tokenizer.from_file(path)
    rng = random.Random(1)
    texts = ["".join(rng.choices("中文字词典語é", k=60_000)), "ab" * 50_000, "".join(rng.choices("aeinrst", k=80_000)), "=-" * 40_000]
    assert list(encoder.encode(texts)) == [library.encode(t, add_special_tokens=False).ids for t in texts]


def test_exact_groups(docs):
    groups = {}
    for r in docs.collect():
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", r.text or ""), []).append((-len(r.text or ""), r.doc_id))
    want = {i: (min(g)[1], len(g)) for g in groups.values() for _, i in g}
    assert by_id(exact_duplicates.exact_duplicates(docs), "keep_id", "group_size") == want


def test_cuckoo_filter_keeps_live_keys_through_growth_and_deletion():
    rng = np.random.default_rng(1)
    keys = rng.integers(0, 2**63, 5000).tolist()
    index = exact_duplicates.CuckooFilter(64)
    for k in keys:
        index.insert(k)
    for k in keys[:2500]:
        index.delete(k)
    assert all(k in index for k in keys[2500:])
    assert sum(k in index for k in keys[:2500]) < 50


def test_near_groups_equal_all_pairs(docs):
    sets = {}
    for r in docs.collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in r.text or ""))
        sets[r.doc_id] = {tuple(words[i:i + 4]) for i in range(max(1, len(words) - 3))} if words else set()
    low = {i: i for i in sets}
    for _ in range(5):
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    low[a] = low[b] = min(low[a], low[b])
    assert by_id(near_duplicates.near_duplicates(docs, 4), "n_shingles", "component_id") == {i: (len(s), low[i]) for i, s in sets.items()}


def test_one_row_of_each_group_stays_when_ids_repeat_or_are_null(spark):
    words = [" ".join(random.Random(i).choices("abcdefghijklmnopqrst", k=60)) for i in range(4)]
    rows = [(1, words[0]), (1, words[0]), (2, words[1]), (2, words[2]), (None, words[3]), (None, words[3]), (None, words[1])]
    table = spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in rows], FORM)
    want = sorted([(1, words[0]), (2, words[1]), (2, words[2]), (0, words[3])])
    for stage, group in ((corpus_pipeline.exact_copies, exact_duplicates.exact_duplicates), (corpus_pipeline.near_copies, near_duplicates.near_duplicates)):
        assert sorted((r.doc_id or 0, r.text) for r in stage(spark, table, "").collect()) == want
        assert group(table).where("kept").count() == 4


def test_secrets_are_scanned_once_and_masked(spark, docs, tmp_path):
    ledger = str(tmp_path / "ledger")
    first = by_id(secrets.scan_secrets(docs, ledger), "spans")
    files = spark.read.parquet(ledger).count()
    assert by_id(secrets.scan_secrets(docs, ledger), "spans") == first
    assert spark.read.parquet(ledger).count() == files
    found = {i: [s.kind for s in spans] for i, (spans,) in first.items() if spans}
    assert list(found.values()) == [["access", "assign", "hex"]]
    masked = by_id(secrets.redact_secrets(docs), "text", "n_chars")[next(iter(found))]
    assert masked == ("x [secret] [secret] [secret]", 28)


def test_secrets_are_found_where_ids_repeat_or_are_null(spark):
    # Made-up credentials.
    texts = [(None, "password: hunter2hunter2"), (7, "x AKIA" + "A1" * 8), (7, "no secret here"), (7, "api_key=abcdefgh1234 z")]
    table = spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in texts], FORM)
    assert sorted((r.doc_id or 0, len(r.spans)) for r in secrets.scan_secrets(table).collect()) == [(0, 1), (7, 0), (7, 1), (7, 1)]
    masked = sorted((r.text, r.n_chars) for r in secrets.redact_secrets(table).collect())
    assert masked == [("[secret]", 8), ("[secret] z", 10), ("no secret here", 14), ("x [secret]", 10)]


def test_license_phrases_and_templates():
    assert licenses.scan("x Licensed under CC-BY 4.0, cc by")[:6] == (9, 2, 3, 7, "cc-by", "cc-by")
    assert licenses.scan("licensed under the Apache License, Version 2.0")[5] == "apache-2.0"
    assert licenses.scan("licensed under the GNU Lesser General Public License, or version 3")[5] == "gpl,gpl-notice"
    assert licenses.scan("licensed under the apache permit version 2.0")[5] == ""
    assert licenses.scan("") == (0, 0, None, None, "", "", 0.0)


def test_packing_keeps_every_token(docs):
    library = Tokenizer.from_file(vocabulary("word_bpe_49k.json"))
    rows = packing.pack_documents(docs, vocabulary("word_bpe_49k.json")).toPandas()
    for r in docs.collect():
        ids = np.array(library.encode(r.text or "", add_special_tokens=False).ids + [0], dtype="<u4")
        want = [zlib.crc32(ids[i:i + 2048].tobytes()) for i in range(0, len(ids), 2048)]
        assert rows[rows.doc_id == r.doc_id].sort_values("piece").ids_crc32.tolist() == want
    for _, own in rows.sort_values("offset").groupby("sequence_id"):
        assert own.offset.tolist() == [0, *own.length.cumsum()[:-1]]
        assert own.length.sum() <= 2048
    assert rows.sequence_id.nunique() <= -(-rows.length.sum() // 2048) + 1


def test_packing_keeps_pieces_that_fit_with_no_other(spark, monkeypatch):
    monkeypatch.setattr(packing, "GROUP_PIECES", 50)
    table = spark.createDataFrame([(i, "the " * (1500 if i % 10 else 300)) for i in range(400)], "doc_id long, text string")
    rows = packing.pack_documents(table, vocabulary("word_bpe_49k.json")).toPandas()
    assert sorted(rows.doc_id) == list(range(400))
    assert rows.groupby("sequence_id").length.sum().max() <= 2048
    for _, own in rows.sort_values("offset").groupby("sequence_id"):
        assert own.offset.tolist() == [0, *own.length.cumsum()[:-1]]


def test_toxicity_on_held_out_documents(spark):
    root = os.environ["TEST_DATA_DIR"] + "/sf0.1"
    labels = spark.read.parquet(root + "/labels.parquet")
    rows = toxicity.score_toxicity(spark.read.parquet(root + "/documents.parquet"), labels).join(labels, "doc_id").where("held_out").toPandas()
    assert (rows.predicted == rows.toxic).mean() > 0.97
    assert rows[rows.toxic == 1].predicted.mean() > 0.85


def test_labelled_texts_are_read_by_many_tasks(spark, tmp_path):
    @F.udf("string")
    def text(i):
        (tmp_path / str(TaskContext.get().partitionId())).touch()
        return f"Text {i}."

    ids = spark.range(0, 40, 1, 4)
    toxicity.fit(ids.select(F.col("id").alias("doc_id"), text("id").alias("text")), ids.selectExpr("id doc_id", "int(id % 2) toxic"))
    assert len(list(tmp_path.iterdir())) == 4


@pytest.mark.parametrize("count", [300, 1500, 10_000])
def test_length_alone_makes_no_text_toxic(count):
    weights = np.zeros(toxicity.SIZE + 1, dtype=np.float32)
    weights[-1] = -6
    for word, weight in (("=awful", 9), ("=odd", 2)):  # made-up weights: one word is toxic, one slightly suspicious
        weights[zlib.crc32(word.encode()) % toxicity.SIZE] = weight
    scorer, clean = toxicity.Scorer(weights), ["The sun is up. "] * count
    assert scorer.located("".join(clean))[0] == 0
    clean[::20] = ["An odd day. "] * len(clean[::20])
    assert scorer.located("".join(clean))[0] < 0.5
    clean[count // 2] = "You are awful. "
    score, start, end = scorer.located("".join(clean))
    assert score > 0.9
    assert "".join(clean)[start:end] == "You are awful. "


def test_role_repair_is_the_cheapest_and_survives_segments(spark):
    roles = ["user", "user", "assistant", "system", "", "assistant", "assistant", "user"] * 40
    turns = spark.createDataFrame([(c, i, r, f"t{i}") for c, n in ((1, 320), (2, 3), (None, 2)) for i, r in enumerate(roles[:n])],
                                  "conv_id long, turn long, role string, text string")
    rows = chat.format_chats(turns, 50).orderBy("position").toPandas()
    cost = {(a, b, way): c for steps in chat.STEPS.values() for a, b, c, way in steps}
    own = rows[rows.conv_id == 1]

    def total(pairs):
        before = ["start", *[role for role, _ in pairs[:-1]]]
        return sum(cost[chat.STATES.index(a), chat.STATES.index(b), way] for a, (b, way) in zip(before, pairs, strict=True))

    assert len(rows) == 325
    assert total(list(zip(own.role, own.action, strict=True))) == total(chat.repair(roles))


def test_main_text_of_unseen_layouts():
    trees = main_text.train()
    for html in main_text.training_pages(60, seed=99):
        nodes = main_text.parse(html)
        every = main_text.kept_blocks(nodes, np.ones(len(nodes)))
        assert main_text.kept_blocks(nodes, trees.log_odds(main_text.features(nodes))) == [b for b in every if b.startswith("@")]


@pytest.mark.parametrize("hidden", [
    "<script>for(i=0;i<n;i++){f()}</script>", "<script><!-- f()</script>", "<SCRIPT>s='<p title=\"'</SCRIPT >", "<style>/* <b */</style>",
    "<template><script>if(a<b)f()</script>x</template>", "<title>a <b</title>", "<button>Go<i>!</i></button>"])
def test_text_after_hidden_elements_stays(hidden):
    nodes = main_text.parse(f"<p>Before</p>{hidden}<p>Article</p><script>g()</script><p>After</p>")
    assert main_text.kept_blocks(nodes, np.ones(len(nodes))) == ["Before", "Article", "After"]


def test_nearest_ranks_exactly_and_skips_unusable_vectors(spark):
    rng = np.random.default_rng(2)
    data = [list(map(float, v)) for v in np.vstack([rng.normal(size=(300, 8)), np.ones((30, 8))])]
    data += [None, [0.0] * 8, [float("nan")] * 8, [None] * 8]
    table = spark.createDataFrame(list(enumerate(data)), "vec_id long, embedding array<double>")
    rows = nearest.nearest(table, table.where("vec_id % 20 = 0"), 5).toPandas()
    x = np.array(data[:330])
    for q, own in rows.groupby("query_id"):
        score = np.einsum("ik,jk->ij", x[[q]], x)[0]
        score[q] = -np.inf
        assert own.sort_values("rank").vec_id.tolist() == np.lexsort((np.arange(330), -score))[:5].tolist()
    assert rows.query_id.nunique() == 17


def test_nearest_finds_neighbours_beside_a_very_common_vector(spark, monkeypatch):
    for name, value in (("ENTRIES", 1), ("BLOCK_ROWS", 200)):
        monkeypatch.setattr(nearest, name, value)
    rng = np.random.default_rng(4)
    x = np.vstack([rng.normal(size=(2000, 32)) + 0.5, np.full((1000, 32), 0.8)])
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    rows = nearest.nearest(table, table.where("vec_id % 20 = 0 and vec_id < 2000"), 10).toPandas()
    score = x[:2000:20] @ x.T
    score[np.arange(100), np.arange(0, 2000, 20)] = -np.inf
    least = dict(zip(range(0, 2000, 20), np.sort(score)[:, -10], strict=True))
    assert rows.groupby("query_id").size().tolist() == [10] * 100
    assert (rows.score >= rows.query_id.map(least) - 1e-9).mean() > 0.98


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    assert not exact_duplicates.exact_duplicates(none).count()
    assert not near_duplicates.near_duplicates(none).count()
    assert not secrets.secret_report(none).count()
    assert not packing.pack_documents(none, vocabulary("word_bpe_49k.json")).count()
    assert not chat.format_chats(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count()


def test_pipeline_drops_copies_and_toxic_texts(spark):
    folder = os.environ["TEST_DATA_DIR"] + "/sf0.001"
    table = spark.read.parquet(folder + "/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:4]:
        kept = stage(spark, table, folder)
        assert kept.columns == table.columns
        assert 0 < kept.count() <= table.count()
    assert corpus_pipeline.run(spark, folder).select("doc_id").distinct().count() <= table.count()
