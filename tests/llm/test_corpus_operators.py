"""Corpus operators against brute force and exact round trips. All texts are made up for the tests."""

import random
import re
import zlib
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from blotter.llm import (
    decontamination, fingerprints, near_copies, packing, personal_data, shards, token_counts, toxicity, warc, wavelet,
)
from blotter.llm.encoding import PieceEncoder, tokenizer_file
from blotter.llm.token_ids import TextEncoder

SCHEMA = "doc_id long, text string, lang string, first_id long"
DRAW = random.Random(5)
WORDS = ["".join(DRAW.choice("abcdefgh") for _ in range(6)) for _ in range(900)]


def _words(n, seed):
    return random.Random(seed).choices(WORDS, k=n)


def _edited(words, edits, seed):
    draw, words = random.Random(seed), list(words)
    for _ in range(edits):
        words[draw.randrange(len(words))] = draw.choice(WORDS)
    return words


BASE = _words(120, 1)
TEXTS = [
    None, "", "   ", "one", "one", "two words", *[" ".join(_edited(BASE, k % 12, k)) for k in range(40)],
    *[" ".join(_words(40, 100 + k)) for k in range(20)], " ".join(_words(4000, 7)), "été  ça\n\n\tva 1.2.3 😀 <|endoftext|>",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(n, t, "en", 9) for n, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[8], (None, "one", "en", 9)], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _runs(text, k):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(words[i : i + k]) for i in range(max(1, len(words) - k + 1))} if words else set()


@pytest.mark.parametrize("block", [near_copies.BLOCK_TEXTS, 7])
def test_near_copies_match_brute_force(docs, empty, monkeypatch, block):
    monkeypatch.setattr(near_copies, "BLOCK_TEXTS", block)
    sets = [_runs(t, 5) for t in TEXTS]
    label = list(range(len(TEXTS)))
    for _ in TEXTS:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    label[i] = label[j] = min(label[i], label[j])
    found = near_copies.near_copy_groups(docs).collect()
    assert len(found) == len(TEXTS) + 2
    for r in found:
        if r.doc_id is not None:
            assert (r.n_shingles, r.component_id, r.kept) == (len(sets[r.doc_id]), label[r.doc_id], label[r.doc_id] == r.doc_id)
    left = near_copies.without_near_copies(docs)
    assert left.columns == docs.columns
    assert sorted((r.doc_id for r in left.collect()), key=lambda x: (x is None, x)) == [*sorted({*label}), None]
    assert near_copies.without_near_copies(empty).count() == 0


def test_only_texts_outside_the_largest_group_are_compared_again(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "BLOCK_TEXTS", 10)
    around = spark.createDataFrame([(0, n, 5) for n in range(100)] + [(200, n, 5) for n in range(200, 230)], "centre long, doc_id long, n_chars long")
    links = spark.createDataFrame([(0, n) for n in range(1, 99)] + [(200, n) for n in range(201, 230)], "src long, dst long")
    met = {}
    for r in near_copies._across_blocks(around, links).collect():
        met.setdefault((r.centre, r.low, r.high), set()).add(r.doc_id)
    assert len(met) == 11 and all(99 in ids for ids in met.values()) and set.union(*met.values()) == set(range(100))


def test_sketches_agree_as_often_as_sets_do():
    draw = np.random.default_rng(3)
    for size in (5, 400):
        shared = draw.integers(0, 1 << 63, size, dtype=np.uint64)
        rates = []
        for _ in range(60):
            a, b = (np.concatenate([shared, draw.integers(0, 1 << 63, size // 4 + 1, dtype=np.uint64)]) for _ in "ab")
            rates.append((near_copies.sketch(a) == near_copies.sketch(b)).mean())
        assert abs(np.mean(rates) - size / (size + 2 * (size // 4 + 1))) < 0.05


def test_passages_are_found_with_edits_and_clean_texts_left(spark, empty):
    items = [(n, " ".join(_words(12 + n, 500 + n))) for n in range(30)] + [(98, None), (99, "too short")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    rows = [(n, " ".join([*_words(50, n), *_edited(items[n][1].split(), n % 3 and 1, n), *_words(30, n + 1)]), "", 0) for n in range(30)]
    rows += [(100 + n, " ".join(_words(200, 900 + n)), "", 0) for n in range(30)] + [(200, None, "", 0), (201, "too short", "", 0), (202, "", "", 0)]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = decontamination.with_passages(docs, benchmark).select("doc_id", "text", F.explode("passages").alias("p")).collect()
    assert {(r.doc_id, r.p.item_id) for r in found} == {(n, n) for n in range(30)} | {(201, 99)}
    assert all(r.text[r.p.start : r.p.end].lower() == dict(items)[r.p.item_id] for r in found if not r.p.edits)
    assert decontamination.without_passages(docs, benchmark).count() == 32
    assert decontamination.without_passages(empty, benchmark).count() == 0
    assert decontamination.without_passages(docs, benchmark.limit(0)).count() == len(rows)


def test_passages_changed_or_cut_at_the_start_are_found():
    items = [(n, " ".join(_words(59 if n < 40 else 150, 2000 + n))) for n in range(80)]
    texts = []
    for n, text in items:
        words = text.split()
        copy = [*_edited(words[:22], 11, n), *words[22:]] if n < 40 else words[25:]
        texts.append(" ".join([*_words(50, 3000 + n), *copy, *_words(30, 4000 + n)]))
    found = decontamination.PassageIndex(items, 0.2).search(texts)
    assert [[r["item_id"] for r in rows] for rows in found] == [[n] for n in range(80)]


def test_short_passages_and_scripts_without_spaces_are_found():
    items = [
        (0, "Who wrote it?"), (1, "seven words make up this short one"), (2, "中国的首都是哪一座城市"), (3, "東京"),
        (4, "ประเทศไทยมีกี่จังหวัด"), (5, "𠀀𠀁"), (6, "?!"), (7, None),
    ]
    texts = {
        "They asked: who wrote  it, and when": [(0, "who wrote  it", 0)], "who never wrote it": [],
        "now seven words make up that short one": [(1, "seven words make up that short one", 1)],
        "问：中国的首都是哪一个城市？": [(2, "中国的首都是哪一个城市", 1)], "私は東京に住む": [(3, "東京", 0)], "東の京": [],
        "ถามว่าประเทศไทยมีกี่จังหวัดครับ": [(4, "ประเทศไทยมีกี่จังหวัด", 0)], "a𠀀𠀁b": [(5, "𠀀𠀁", 0)], "?!": [],
    }
    found = decontamination.PassageIndex(items, 0.2).search(list(texts))
    assert [[(r["item_id"], t[r["start"] : r["end"]], r["edits"]) for r in rows] for t, rows in zip(texts, found)] == [*texts.values()]


def test_personal_data_is_found_and_redacted(spark, empty):
    card = "4111 1111 1111 1111"
    texts = [
        f"écrire à a.b@c.de_x@y.org, host 10.0.0.1 or 1.2.3.999; card {card}, tel +49 (30) 1234-5678",
        "4111 1111 1111 1112 +12 34", None, "", "nothing here", "x" * 20000, "1" * 5000, "a." * 4000 + "@b.c",
    ]
    docs = spark.createDataFrame([(n, t, "", 0) for n, t in enumerate(texts)], SCHEMA)
    found = docs.select("doc_id", personal_data.listed(personal_data.candidates(F.col("text"))).alias("all")).collect()
    spans = [(x.split(":")[0], texts[0][int(x.split(":")[1]) : int(x.split(":")[2])]) for x in found[0]["all"].split(",")]
    assert [s for s in spans if s[1] != "1.2.3.999"] == [
        ("email", "a.b@c.de"), ("email", "_x@y.org"), ("ip", "10.0.0.1"), ("card", card), ("phone", "+49 (30) 1234-5678"),
    ]
    clean = {r.doc_id: r.text for r in personal_data.without_personal_data(docs).collect()}
    assert clean[0] == "écrire à [email][email], host [ip] or 1.2.3.999; card [card], tel [phone]"
    assert [clean[n] for n in range(1, 7)] == texts[1:7] and clean[7] == "[email]"
    assert personal_data.without_personal_data(empty).columns == empty.columns


def _strict_spans(text):
    """Spans of the four strict kinds, by plain patterns and checks."""
    def luhn(digits):
        return sum(sum(divmod(int(d) * (1 + n % 2), 10)) for n, d in enumerate(reversed(digits))) % 10 == 0

    checks = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v, d: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v, d: all(int(x) <= 255 for x in v.split("."))),
        "card": (r"[0-9]([ -]?[0-9])+", lambda v, d: 14 <= len(d) <= 19 and luhn(d)),
        "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda v, d: 10 <= len(d) <= 15),
    }
    found = [
        (m.start(), n, f"{kind}:{m.start()}:{m.end()}")
        for n, (kind, (pattern, passes)) in enumerate(checks.items())
        for m in re.finditer(pattern, text or "") if passes(m[0], re.sub("[^0-9]", "", m[0]))
    ]
    return ",".join(x for _, _, x in sorted(found))


def test_strict_spans_match_plain_patterns(spark):
    draw = random.Random(9)  # the addresses and numbers are made up
    parts = ["a.b@c.de", "x@y", "@", "10.0.0.1", "1.2.3.4.5", "300.1.1.1", "4111 1111 1111 1111", "4111-1111-1111-1112", "+49 (30) 1234-5678", "+1", "é😀", " ", " ", "\n", "-", "7"]
    texts = ["".join(draw.choices(parts, k=n)) for n in [*range(60), 700, 3000]]
    docs = spark.createDataFrame([(n, t, "", 0) for n, t in enumerate([None, *texts])], SCHEMA)
    strict = F.filter(personal_data.candidates(F.col("text")), lambda x: x["base"])
    found = {r.doc_id: r.spans for r in docs.select("doc_id", personal_data.listed(strict).alias("spans")).collect()}
    assert found == {n: _strict_spans(t) for n, t in enumerate([None, *texts])}


def test_keys_are_told_from_other_runs_of_letters_and_digits(spark):
    draw = random.Random(4)  # the keys are made up
    rows = []
    for n in range(120):
        run = "".join(draw.choices("0123456789abcdef", k=40 if n % 4 < 2 else 23)) + "a1"[: n % 4 // 2 * 2]
        rows.append((n, f'set token = "{run}" here' if n % 2 else f"see commit {run} there", "", 0))
    clean = personal_data.without_personal_data(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.doc_id for r in clean if "[secret]" in r.text} == set(range(1, 120, 2))
    assert {r.text for r in clean if r.doc_id % 2} == {'set token = "[secret]" here'}


def test_columns_with_names_used_on_the_way_stay(spark):
    passage = " ".join(BASE)
    rows = [(1, "write to ann@example.org", "a", 1, 2), (2, None, "b", 3, 4), (3, passage, "c", 5, 6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, Candidates string, passages int, _passages int")
    redacted = personal_data.without_personal_data(docs)
    assert redacted.columns == docs.columns
    assert sorted(map(tuple, redacted.collect())) == [(1, "write to [email]", "a", 1, 2), *rows[1:]]
    benchmark = spark.createDataFrame([(9, passage)], "item_id long, text string")
    left = decontamination.without_passages(docs, benchmark)
    assert left.columns == docs.columns and sorted(map(tuple, left.collect())) == rows[:2]


def test_archive_folders_lie_in_the_default_storage(spark):
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    before = conf.get("fs.defaultFS")
    try:
        conf.set("fs.defaultFS", "hdfs://names:8020/")
        assert warc.full_address(spark, "/jobs/a") == "hdfs://names:8020/jobs/a"
        assert warc.full_address(spark, "s3a://bucket/a") == "s3a://bucket/a"
    finally:
        conf.set("fs.defaultFS", before)
    assert warc.full_address(spark, "/jobs/a") == "/jobs/a"


def test_labelers_that_agree_are_trusted():
    share, chances, likely = personal_data.reliabilities({"111": 60.0, "110": 10.0, "000": 60.0, "001": 10.0, "01-": 5.0})
    assert likely["111"] > 0.95 > 0.05 > likely["000"] and 0.3 < share < 0.7
    assert chances[0][0] - chances[0][1] > chances[2][0] - chances[2][1]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_pieces_encode_like_the_tokenizer(name):
    draw = random.Random(2)
    texts = TEXTS + ["".join(draw.choice("ab É.,'1 \n\t\x1c ß😀") for _ in range(30)) for _ in range(500)]
    texts += ["".join(draw.choice(["a", "B", "é", " ", " ", "  ", "\xa0", "\u2003", "\u3000", "£", "中", "\n", "'s", "\x85", "\x1f"]) for _ in range(12)) for _ in range(3000)]
    encoder = PieceEncoder(tokenizer_file(name), limit=50)
    want = [np.array(e.ids, "<u4").tobytes() for e in encoder.tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]
    assert list(encoder.encode(texts[: len(TEXTS) + 500])) == want[: len(TEXTS) + 500]
    for fast in (TextEncoder(tokenizer_file(name)), TextEncoder(tokenizer_file(name), slots=64, most=20_000)):
        for _ in range(2):
            assert [ids.astype("<u4").tobytes() for ids in fast.encode(texts)] == want


def test_token_files_packing_and_counts_keep_every_token(spark, docs, scratch):
    path = tokenizer_file("byte_bpe_50k.json")
    encoder = PieceEncoder(path)
    ids = [np.frombuffer(x, "<u4") for x in encoder.encode(TEXTS)]
    ids = [np.append(x, 0).astype("<u4") for x in ids]
    unique = docs.where("doc_id IS NOT NULL").dropDuplicates()
    wavelet.write_shards(unique, f"{scratch}/tokens", path, shard_tokens=500)
    found = {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in wavelet.read_documents(spark, f"{scratch}/tokens").collect()}
    starts = np.cumsum([0, *map(len, ids)])
    assert found == {n: (starts[n], len(x), zlib.crc32(x)) for n, x in enumerate(ids)}

    pieces = packing.packed_documents(spark, unique, path, size=256, keep_ids=True).collect()
    assert all((np.frombuffer(r.ids, "<u2") == ids[r.doc_id][r.start : r.start + r.length]).all() for r in pieces)
    assert [len(x) for x in TextEncoder(path).encode([None, "", ""])] == [0, 0, 0]
    assert sum(r.length for r in pieces) == starts[-1] and max(r.length for r in pieces) <= 256
    assert all(zlib.crc32(ids[r.doc_id][r.start : r.start + r.length]) == r.ids_crc32 for r in pieces)
    places = {}
    for r in pieces:
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for held in places.values():
        ends = np.cumsum([0, *(n for _, n in sorted(held))])
        assert [a for a, _ in sorted(held)] == ends[:-1].tolist() and ends[-1] <= 256

    counted = token_counts.with_prefix_counts(unique, path).where("doc_id = 30").first()
    for end, n in list(zip(counted.prefix.ends, counted.prefix.tokens))[::10]:
        assert len(encoder.tokenizer.encode(TEXTS[30][:end], add_special_tokens=False).ids) == n


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_texts_without_spaces_have_counts_inside(spark, name):
    draw = random.Random(4)
    texts = [
        "\n".join(_words(300, 6)), "".join(chr(draw.randrange(0x4E00, 0x5E00)) for _ in range(900)),
        "a\tb  c\r\n\n d\x1ce " + "x1-é😀" * 60 + "\nend", " ".join(_words(50, 8)) + "\n\n" + " ".join(_words(50, 9)),
    ]
    docs = spark.createDataFrame([(n, t, "", 0) for n, t in enumerate(texts)], SCHEMA)
    counted = token_counts.with_prefix_counts(docs, tokenizer_file(name))
    encoder = PieceEncoder(tokenizer_file(name))
    for r in counted.select("text", "prefix", token_counts.longest_prefix(F.col("prefix"), 100).alias("fits")).collect():
        exact = [len(encoder.tokenizer.encode(r.text[:end], add_special_tokens=False).ids) for end in r.prefix.ends]
        assert r.prefix.tokens == exact and r.prefix.ends == sorted({*r.prefix.ends}) and r.prefix.ends[-1] == len(r.text)
        assert {m.start() for m in re.finditer(r"(?<=\w)(?=\n)", r.text)} <= {*r.prefix.ends}
        assert 90 <= len(encoder.tokenizer.encode(r.text[: r.fits], add_special_tokens=False).ids) <= 100


def test_wavelet_matrix_access_rank_and_select():
    ids = np.random.default_rng(1).integers(0, 40, 3000).astype(np.uint16)
    matrix = wavelet.WaveletMatrix(*wavelet.WaveletMatrix.pack(ids, 6))
    assert (matrix.ids() == ids).all() and [matrix[i] for i in range(0, 3000, 97)] == ids[::97].tolist()
    for value in (0, 7, 39, 63):
        places = np.flatnonzero(ids == value)
        assert matrix.rank(value, 2000) == (places < 2000).sum()
        assert matrix.select(value, 5) == (places[5] if len(places) > 5 else -1)


def test_jump_hashing_moves_rows_only_to_the_new_shard(spark):
    rows = spark.range(20000).select(shards.jump_shard(F.col("id"), 40).alias("a"), shards.jump_shard(F.col("id"), 41).alias("b")).collect()
    counts = np.bincount([r.a for r in rows], minlength=40)
    assert len(counts) == 40 and 380 < counts.min() and counts.max() < 620
    moved = [r for r in rows if r.a != r.b]
    assert {r.b for r in moved} == {40} and 350 < len(moved) < 650
    slots = shards.with_slots(spark.range(1000).select(F.col("id").alias("doc_id"), (F.col("id") % 3).alias("shard")), per_chunk=50)
    for shard in range(3):
        own = sorted(r.slot for r in slots.where(F.col("shard") == shard).collect())
        assert own == list(range(len(own)))


def test_archives_give_back_every_page(spark, tmp_path):
    long = "<p>é</p>" * 40
    html = [None, "", "short", "short", long, long, "\r\n\r\n" * 30, long + "x"]
    pages = spark.createDataFrame([(n, "http://a/\r\nb", h) for n, h in enumerate(html)], "page_id long, url string, html string")
    marked = warc.write_archives(warc.mark_revisits(pages), f"{tmp_path}/streams")
    marked.write.parquet(f"{tmp_path}/written")
    warc.normalise(spark.read.parquet(f"{tmp_path}/written"), f"{tmp_path}/records").write.parquet(f"{tmp_path}/files")
    found = {r.page_id: r for r in warc.read_archives(spark.read.parquet(f"{tmp_path}/files")).collect()}
    for n, text in enumerate(html):
        data = (text or "").encode()
        assert (found[n].payload_bytes, found[n].payload_digest) == (len(data), sha256(data).hexdigest())
        assert (found[n].record_type, found[n].refers_to) == (("revisit", 4) if n == 5 else ("response", None))


def test_fingerprints_estimate_shared_runs(spark):
    rows = [(n, " ".join(BASE * 2), " ".join(_edited(BASE * 2, n, n))) for n in range(0, 40, 4)]
    rows += [(100, None, ""), (101, "", "x"), (102, "one", "one")]
    likeness = fingerprints.likeness(fingerprints.fingerprint(F.col("a")), fingerprints.fingerprint(F.col("b")))
    for r in spark.createDataFrame(rows, "n long, a string, b string").select("n", "a", "b", likeness.alias("like")).collect():
        a, b = _runs(r.a, 5), _runs(r.b, 5)
        want = len(a & b) / len(a | b) if a | b else 1.0
        assert abs(r.like - want) < 0.13, (r.n, r.like, want)


def test_toxicity_learns_words_but_not_groups(spark):
    draw = random.Random(4)
    rows = []
    for n in range(600):
        toxic = n % 3 == 0
        words = [*_words(30, n), *(["vileword"] if toxic else []), *(["muslims"] if toxic and draw.random() < 0.7 else [])]
        rows.append((" ".join(words), int(toxic)))
    weights = toxicity.train(spark.createDataFrame(rows, "text string, toxic int"))
    tests = spark.createDataFrame([("the muslims " + " ".join(_words(20, 999)),), ("a vileword here",), (None,), ("",)], "text string")
    neutral, bad, null, blank = (r[0] for r in tests.select(toxicity.toxicity(weights)).collect())
    assert neutral < 0.7 <= bad and null == blank < 0.7
    assert toxicity.train(spark.createDataFrame([], "text string, toxic int")) == {0: -20.0}


def test_pipeline_runs_over_odd_rows(spark, odd):
    packed = corpus_pipeline.run(spark, odd)
    assert packed.count() > 0
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 2048").count() == 0
