"""Fill-in-the-middle texts, languages and collocations against brute force. All texts are made up for the tests."""

import random
import re
import zlib
from collections import Counter
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from blotter.llm import collocations, fill_in_middle, languages

SCHEMA = "doc_id long, text string, lang string, row int, piece string"
DRAW = random.Random(3)
ODD = [None, "", " ", "\n\t ", "word", "one two ", "  é 中文 ß\r\n x", "holds <M> marker", "<", "😀 " * 9000, "x" * 40000, "same", "same"]


def _docs(spark, rows):
    """Rows with columns named like some that the operators use themselves."""
    return spark.createDataFrame([(n, t, lang, 7, "own") for n, t, lang in rows], SCHEMA)


@pytest.fixture()
def odd_rows(tmp_path, spark):
    rows = [(n, t, None if n % 3 else "en") for n, t in enumerate(ODD * 9)] + [(None, "no id here", "en"), (4, "again", "en"), (4, "again", "en")]
    _docs(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    return rows


def _middle(doc_id, text):
    """Form, prefix, middle and output of a text, worked out with plain regular expressions."""
    units = re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text)
    digits = sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digits[8 * k : 8 * k + 8], 16) for k in range(4)]
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(x) for x in (units[:a], units[a:b], units[b:]))
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return len(units), "plain", None, None, text
    if h[3] % 100 < 80:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_middles_match_plain_code_and_restore_the_text(spark, tmp_path, odd_rows, monkeypatch):
    monkeypatch.setattr(fill_in_middle, "CHUNK", 50)
    want = Counter()
    for doc_id, text, _ in odd_rows:
        *facts, output = _middle(doc_id, text or "")
        want[doc_id, *facts, *(sha256(t.encode()).hexdigest() for t in (output, text or ""))] += 1
    assert {k[2] for k in want} == {"plain", "psm", "spm"}
    assert Counter(map(tuple, fill_in_middle.document_middles(spark, str(tmp_path)).collect())) == want
    texts = fill_in_middle.training_texts(fill_in_middle.output_pieces(spark.read.parquet(f"{tmp_path}/documents.parquet")))
    assert Counter((r.doc_id, r.text) for r in texts.collect()) == Counter((d, _middle(d, t or "")[-1]) for d, t, _ in odd_rows)


def test_automaton_knows_exactly_the_runs_of_its_text():
    text = DRAW.choices(range(3), k=60)
    following = languages.automaton(text)
    runs = {tuple(text[a:b]) for a in range(60) for b in range(a + 1, 61)}
    for length in range(1, 7):
        for _ in range(200):
            run, state = tuple(DRAW.choices(range(3), k=length)), 0
            for symbol in run:
                state = following[state].get(symbol) if state is not None else None
            assert (state is not None) == (run in runs)


def test_phrases_are_the_longest_known_runs():
    model = languages.Languages((("a", "abracadabra banana"), ("b", "xyz")))
    for text in ("banana abra", "cadab xyz nab", "z", ""):
        for k, known in enumerate(("abracadabra banana", "xyz")):
            phrases, at = 0, 0
            while at < len(text):
                at = max(at + 1, *(end for end in range(at, len(text) + 1) if text[at:end] in known))
                phrases += 1
            assert model.phrases([model.read(text)])[0, k] == phrases


def test_languages_are_told_apart_on_held_out_texts(spark, tmp_path):
    parts = {"aa": "ka lo mi su ter", "bb": "ßen ück ach ein lo", "cc": "中 文 字 母 語"}
    rows = []
    for n in range(600):
        lang = ("aa", "bb", "cc")[n % 3]
        words = ["".join(DRAW.choices(parts[lang].split(), k=3)) for _ in range(DRAW.choice([5, 30, 400 if n < 30 else 9]))]
        rows.append((n, " ".join(words).title(), lang))
    rows += [(700, None, "aa"), (701, "", "aa"), (702, "12 $$ !", "aa"), (703, "Kalomi", None), (None, "kalomi lomisu terka", None)]
    _docs(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: r for r in languages.document_languages(spark, str(tmp_path)).collect()}
    assert len(found) == len(rows) and all(0 <= r.score <= 1 for r in found.values())
    for doc_id, _, lang in rows[:600]:
        assert found[doc_id].held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
    assert sum(found[d].lang_pred == lang for d, _, lang in rows[:600] if found[d].held_out) >= 0.98 * sum(r.held_out for r in found.values())
    assert [(found[n].lang_pred, found[n].score) for n in (700, 701, 702)] == [("und", 0.0)] * 3
    assert found[703].lang_pred == found[None].lang_pred == "aa"


def _phrases(rows, least, most, inside):
    """Collocations by counting every phrase of every text in memory."""
    found = []
    for lang in {r[2] or "und" for r in rows}:
        f = Counter()
        for _, text, own in rows:
            if (own or "und") == lang:
                low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
                for words in (re.findall(r"[^ \t]+", p) for p in re.split(r"[.,;:!?\n-\r]", low)):
                    f.update(tuple(words[i : i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
        n = sum(v for k, v in f.items() if len(k) == 1)
        often = {k: a for k, a in f.items() if len(k) > 1 and a >= least}
        scored = []
        for k, a in often.items():
            if len(k) == 2 and any(len(x) == 3 and k in (x[:2], x[1:]) and 100 * b >= inside * a for x, b in often.items()):
                continue
            score, _, left, right = min((1_000_000 * a * a // (f[k[:c]] * f[k[c:]]), c, f[k[:c]], f[k[c:]]) for c in range(1, len(k)))
            scored.append((-score, -a, " ".join(k).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:most], 1):
            found.append((lang, rank, phrase.decode(), -a, left, right, n, -score))
    return found


def test_collocations_match_counting_in_memory(spark):
    words = [*"abcdefgh", "É", "é", "Zz", "zz", "a\xa0b"]
    rows = [(n, "".join(DRAW.choice(words) + DRAW.choice([" ", " ", " ", "  ", "\t", ", ", ".\n"]) for _ in range(DRAW.choice([3, 60]))), DRAW.choice(["en", "de", None])) for n in range(400)]
    rows += [(n, " ".join("abcdefgh"[k % 8] for k in range(3000)), "en") for n in range(3)]  # long pieces
    rows += [(500 + n, "one passage that many texts share, a b c", "en") for n in range(500)] + [(9, None, "en"), (9, "", None), (None, ",,; .", "en")]
    docs = _docs(spark, rows)
    for least, most, inside in ((10, 2000, 50), (40, 20, 80)):
        found = [tuple(r) for r in collocations.collocations(docs, least, most, inside).collect()]
        assert sorted(found) == sorted(_phrases(rows, least, most, inside))
    assert collocations.collocations(docs.limit(0)).count() == 0


def test_scores_are_exact_beyond_64_bits(spark):
    a, left, right = 10**12 + 7, 10**12 + 9, 3 * 10**12 + 1
    row = spark.createDataFrame([(a, left, right)], "a long, l long, r long")
    assert row.select(collocations.score(F.col("a"), F.col("l"), F.col("r"))).first()[0] == 10**6 * a * a // (left * right)


def test_empty_tables_give_no_rows(spark, tmp_path):
    _docs(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert fill_in_middle.document_middles(spark, str(tmp_path)).count() == 0
    assert languages.document_languages(spark, str(tmp_path)).count() == 0


def test_frequent_keys_are_looked_up_without_moving_the_table(spark, monkeypatch):
    keys = spark.range(20_000).select((F.col("id") * 7919).alias("key"))
    table = spark.range(200_000).select((F.col("id") * 7919).alias("own")).unionByName(spark.sql("SELECT CAST(NULL AS BIGINT) AS own"))
    for most in (collocations.MOST_FILTER_ROWS, 2):
        monkeypatch.setattr(collocations, "MOST_FILTER_ROWS", most)
        kept = collocations.keep_known(keys)(table, "own")
        assert "Exchange hashpartitioning" not in kept._jdf.queryExecution().executedPlan().toString()
        found = {r.own for r in kept.collect()}
        assert None not in found and found >= {n * 7919 for n in range(20_000)}
        assert len(found) < (24_000 if most > 2 else 200_000)
