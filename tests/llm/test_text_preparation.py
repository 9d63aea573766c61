"""Every text-preparation operator against a brute-force version or an exact round trip, on small rows with odd ones.

All texts, vectors, chat turns and personal data here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
import sys
import tracemalloc
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
from dupewise.llm import (chat, mixing, packing, personal_data, quality, sharding, shingle_join, token_files,
                          vector_links, warc)
from dupewise.llm.encoding import TextEncoder
from dupewise.session import build_session, checkpoint_root, ship_package

DOCS = "doc_id long, text string, source string, lang string, chunk string, size int, vector string"


@pytest.fixture(scope="module")
def spark(tmp_path_factory):
    session = build_session("local[4]", 4, extra={"spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared"))})
    ship_package(session)
    return session


@pytest.fixture(scope="module")
def tokenizer():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _texts() -> list[str | None]:
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdeé ñß"[:8], k=rng.randint(2, 7))).strip() or "x" for _ in range(900)]
    texts = [" ".join(rng.choices(words, k=rng.choice([3, 40, 120, 400]))) for _ in range(60)]
    for t in texts[:15]:  # near copies with one word changed
        own = t.split(" ")
        own[rng.randrange(len(own))] = "changed"
        texts.append(" ".join(own))
    return [*texts, *texts[:5], None, "", "  \n ", "one two", "ONE two", " ".join(rng.choices(words, k=9000)), "a　 b\r\n\tc\x1fd"]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts, with columns whose names the operators use inside, null values, and one row twice."""
    rows = [(i, t, [None, "b", "a", "c"][i % 4], None if i % 9 == 0 else "en", "x", 1, "y") for i, t in enumerate(_texts())]
    return spark.createDataFrame(rows, DOCS).cache()


def test_token_files_round_trip(spark, docs, tokenizer, tmp_path):
    token_files.write_token_files(docs, str(tmp_path / "t"), tokenizer, segment_tokens=2_000)
    from tokenizers import Tokenizer
    plain, start = Tokenizer.from_file(tokenizer), 0
    for r, text in zip(token_files.read_token_files(spark, str(tmp_path / "t")).orderBy("doc_id").collect(), _texts(), strict=True):
        want = plain.encode(text or "", add_special_tokens=False).ids + [0]
        assert (r["start"], np.frombuffer(r["ids"], "<u4").tolist()) == (start, want)
        start += len(want)


def test_boundary_lists_give_every_value():
    for values in ([], [0], [5], [0, 0, 7, 7, 900], np.cumsum(np.arange(500) % 37), [2**50, 2**50 + 3]):
        coded, end = token_files.EliasFano.from_bytes(data := token_files.EliasFano.of(np.array(values, np.uint64)).to_bytes(), 0)
        assert coded.values().tolist() == list(values) == [coded.select(i) for i in range(len(values))] and end == len(data)


def test_encoder_forgets_without_changing_ids(tokenizer):
    texts = [t or "" for t in _texts()] + ["a<|endoftext|> b"]
    assert TextEncoder(tokenizer, remember=50).encode(texts) == [TextEncoder(tokenizer).encode([t])[0] for t in texts]


def test_encoder_merges_new_words_without_splitting_them_again(tokenizer, monkeypatch):
    # Made-up texts with all that can stand beside a letter.
    rng = random.Random(6)
    beside = ["ab", "é", "Ñ", "'s", "'", "'ll", ".", ", ", "\n", " ", "  ", "\t", "1", "²", "λ", "a\u0301", "中", "_", "\x85", "\xa0", "İ", "ª", "\0", "\x1c"]
    texts = ["".join(rng.choices(beside, k=rng.randint(1, 12))) for _ in range(5_000)]
    code = TextEncoder(tokenizer)
    assert code.encode(texts) == code._whole(texts)
    split = []
    whole = code._whole
    monkeypatch.setattr(code, "_whole", lambda words: split.extend(words) or whole(words))
    code.encode(["Nuvolant thérionas, quebrist. Ostrevane (morlith)"])
    assert not {" thérionas", " quebrist", " Ostrevane"} & {w.rstrip(",.") for w in split}


def test_encoder_looks_each_different_word_up_once(tokenizer):
    class Counted(dict):
        asked = 0

        def get(self, word, default=None):
            self.asked += 1
            return super().get(word, default)

        def __getitem__(self, word):
            return self.get(word)

    code = TextEncoder(tokenizer)
    code._known = known = Counted()
    assert code.encode([" one (two), three" * 1_000]) == code._whole([" one (two), three" * 1_000])
    assert known.asked < 20


def test_encoder_cuts_between_letters_digits_and_signs(tokenizer):
    # Made-up texts in which signs, digits and letters of one and two bytes stand side by side.
    rng = random.Random(8)
    beside = ["a", "S", "t", "é", "ė", "ķ", "×", "÷", "µ", "'", "(", "-", "4", "٣", "½", " ", "\n", "\x7f", "’", "\u2028", "\u180e", "😀"]
    texts = ["".join(rng.choices(beside, k=rng.randint(0, 9))) for _ in range(20_000)]
    code = TextEncoder(tokenizer)
    assert code.encode(texts) == code._whole(texts)
    assert code.encode([]) == [] and code.encode(["", ""]) == [b"", b""]


def test_packing_places_every_token_once(docs, tokenizer):
    rows = packing.pack_documents(docs.union(docs.limit(3)), tokenizer).collect()
    held = Counter()
    for r in rows:
        assert r["n_tokens"] == sum(r["lengths"]) <= 2048 == len(r["input_ids"])
        for name, n in zip(r["doc_ids"], r["lengths"]):
            held[name] += n
    code = TextEncoder(tokenizer)
    want = Counter({i: len(b) // 4 + 1 for i, b in enumerate(code.encode([t or "" for t in _texts()]))})
    assert sum(held.values()) > sum(want.values()) and all(held[i] in (n, 2 * n) for i, n in want.items())


def test_archives_round_trip_with_revisits(spark, tmp_path):
    rows = [(1, "http://a/", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "http://b/\r\nx", None), (4, "u", ""), (None, "n", "<i>"), (6, "big", "z" * 300_000)]
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), str(tmp_path / "w"))
    found = {r["page_id"]: r for r in warc.read_archives(spark, str(tmp_path / "w")).collect()}
    assert {k: (r["record_type"], r["refers_to"], r["payload_bytes"]) for k, r in found.items()} == {
        1: ("revisit", 2, 9), 2: ("response", None, 9), 3: ("revisit", 4, 0), 4: ("response", None, 0), None: ("response", None, 3),
        6: ("response", None, 300_000)}
    assert found[2]["payload"].decode() == "<p>é</p>" and len(list((tmp_path / "w").glob("*.warc.zst"))) > 0


def test_shards_are_even_and_gapless(docs):
    rows = sharding.tree_shards(docs, {"length": F.length("text"), "lang": sharding.category("lang")}, shards=3).collect()
    slots = defaultdict(list)
    for r in rows:
        slots[r["shard"]].append(r["slot"])
    assert len(rows) == len(_texts()) and set(slots) <= {0, 1, 2} and all(sorted(s) == list(range(len(s))) for s in slots.values())
    sizes = Counter()
    for r in rows:
        sizes[r["shard"]] += r["size"]
    largest = max(r["size"] for r in rows)
    assert max(sizes.values()) - min(sizes.values()) <= 2 * largest


def test_mix_meets_its_targets(docs):
    rows = mixing.mix_sources(docs).collect()
    source = {i: [None, "b", "a", "c"][i % 4] for i in range(len(rows))}
    taken, target, most = Counter(), {}, Counter()
    for r in rows:
        s = source[r["doc_id"]]
        taken[s] += r["copies"] * r["size"]
        target[s], most[s] = r["target"], max(most[s], r["size"])
        assert 0 <= r["copies"] <= 2 and r["target"] <= 2 * r["source_size"]
    assert all(abs(taken[s] - t) <= most[s] / 2 + 1 for s, t in target.items())
    assert abs(sum(target.values()) - 1.5 * sum(r["size"] for r in rows)) < 1e-6 * sum(target.values())


def _shingles(text: str | None, k: int) -> frozenset:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate({c: c + 32 for c in range(65, 91)}))
    return frozenset(tuple(words[i:i + k]) for i in range(max(len(words) - k + 1, min(1, len(words)))))


@pytest.mark.parametrize("task_shingles", [1_000_000, 300])
def test_shingle_groups_match_all_pairs(docs, task_shingles):
    found = {r["doc_id"]: r for r in shingle_join.similar_groups(docs, task_shingles=task_shingles).collect()}
    sets = [_shingles(t, 4) for t in _texts()]
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 85 * len(a | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    assert {i: (r["n_shingles"], r["component_id"]) for i, r in found.items()} == {i: (len(s), group[i]) for i, s in enumerate(sets)}


def test_common_phrases_do_not_make_one_large_component(spark, monkeypatch):
    # Made-up texts: each joins two phrases that others use too, and every tenth has a near copy.
    rng = random.Random(8)
    phrases = [" ".join(f"w{rng.randrange(10**6)}" for _ in range(9)) for _ in range(150)]
    texts = [" ".join([phrases[i % 150], phrases[rng.randrange(150)], *(f"x{rng.randrange(10**6)}" for _ in range(3))]) for i in range(600)]
    texts += [t + " more" for t in texts[::10]]
    compared = []
    inner = shingle_join._compare
    monkeypatch.setattr(shingle_join, "_compare", lambda *args: compared.extend(a for a in args if isinstance(a, DataFrame) and "component" in a.columns) or inner(*args))
    groups = shingle_join.similar_groups(spark.createDataFrame(enumerate(texts), "doc_id long, text string"), task_shingles=1000)
    assert all(r["component_id"] == (10 * (r["doc_id"] - 600) if r["doc_id"] >= 600 else r["doc_id"]) for r in groups.collect())
    assert compared[0].groupBy("component").count().agg(F.max("count")).first()[0] < 60


def test_shingle_join_leaves_no_sketches_and_shuffles_few_texts(spark, docs):
    held = lambda: set(Path(checkpoint_root(spark).removeprefix("file:")).glob("sketches-*/data"))
    before = held()
    assert shingle_join.similar_groups(docs).count() == len(_texts())
    assert held() == before
    ids = spark.range(20_000).withColumnRenamed("id", "doc_id")
    found = {r["doc_id"] for r in shingle_join._perhaps_in(ids, ids.where("doc_id % 10 = 3")).collect()}
    assert set(range(3, 20_000, 10)) <= found and len(found) < 2_100


@pytest.mark.parametrize("task_rows", [1024, 20])
def test_vector_links_match_all_pairs(spark, task_rows):
    rng = np.random.default_rng(1)
    base = rng.standard_normal((4, 16))
    rows = [(i, (base[i % 4] + 0.03 * rng.standard_normal(16)).tolist(), i % 2) for i in range(120)]
    rows += [(200, rows[0][1], 0), (201, rows[0][1], None), (202, None, 0), (203, [0.0] * 16, 0), (204, [float("nan")] * 16, 0), (205, [1.0, None], 0), (206, [], 0)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    found = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in vector_links.link_vectors(frame, task_rows=task_rows).collect()}
    near = lambda a, b: np.dot(a, b) >= 0.93 * np.linalg.norm(a) * np.linalg.norm(b)
    for i, v, label in rows[:121]:
        linked = [j for j, w, other in rows[:121] if other == label and near(v, w)]
        assert found[i] == (len(linked) - 1, min(linked))
    assert all(found[i] == (0, i) for i in range(201, 207))


def test_training_holds_little_more_than_its_features():
    rng = random.Random(1)
    texts = [" ".join(str(rng.random()) for _ in range(150)) for _ in range(1000)]
    tracemalloc.start()
    quality.fit(texts, np.arange(1000) % 3 > 0, rounds=2)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 85_000_000


def test_quality_counts_and_held_out_verdicts(spark, docs):
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("aeinrst", k=5))
    rows = [(i, " ".join(word() + ("$$$" if i % 3 == 0 else "") for _ in range(60)), int(i % 3 != 0)) for i in range(600)]
    model = quality.fit([t for _, t, _ in rows[:400]], np.array([q for _, _, q in rows[:400]]))
    frame = spark.createDataFrame(rows[400:], "doc_id long, text string, quality int")
    judged = quality.judge(frame, model).collect()
    assert sum(r["kept"] == bool(r["quality"]) for r in judged) >= 0.97 * len(judged)
    for r in quality.judge(docs, model).collect():
        text = _texts()[r["doc_id"]] or ""
        words, places = re.findall(r"[^\x20\x09-\x0D]+", text), defaultdict(list)
        for i in range(len(words) - 4):
            places[tuple(words[i:i + 5])].append(i)
        again = {j for p in places.values() if len(p) > 1 for i in p for j in range(i, i + 5)}
        assert (r["n_words"], r["word_chars"], r["n_repeat_words"]) == (len(words), sum(map(len, words)), len(again))


def test_anchors_find_what_plain_patterns_find():
    rng = random.Random(8)
    parts = ["a.b+c@x-y.example.org", "@", "4111 1111 1111 1111", "4111111111111112", "10.0.0.255", "1.2.3.4.5", "256.1.1.1", "+1 (555) 010-9999",
             "+12", "++44 20 7946 0958", "x@y", "é@a.b", " ", ".", "-", "7", "a@b.c@d.e"]
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}

    def valid(kind: str, text: str) -> bool:
        digits = re.sub(r"\D", "", text)
        return {"email": True, "ip": kind != "ip" or all(int(p) <= 255 for p in text.split(".")),
                "card": 16 <= len(digits) <= 19 and personal_data._luhn(digits), "phone": 8 <= len(digits) <= 15}[kind]

    for _ in range(3_000):
        text = "".join(rng.choices(parts, k=8))
        want = [(k, m.start(), m.end()) for k, p in patterns.items() for m in re.finditer(p, text) if valid(k, m[0])]
        assert [s for s in personal_data.find_spans(text) if s[0] in patterns] == want, text
    text = "IBAN GB82 WEST 1234 5698 7654 32 and http://me:secret@host/x"
    assert [(k, text[a:b]) for k, a, b in personal_data.find_spans(text)] == [
        ("account", "GB82 WEST 1234 5698 7654 32"), ("login", "me:secret@host")]


def test_personal_data_search_takes_any_text():
    kelvin = "IBAN GB82 WEST 1234 5698 7654 3\u212a"
    assert personal_data.find_spans(kelvin) == []
    zeros = "0" * 5000 + "1.1.1.1"
    assert personal_data.find_spans(zeros) == [("ip", 0, len(zeros))]
    rng = random.Random(6)
    cues = ["IBAN ", "account no: ", "http://", "@", "+", "1", "22.", "a:b@", " ", "-"]
    for _ in range(3_000):
        text = "".join(rng.choice(cues) if rng.random() < 0.5 else chr(rng.choice([rng.randrange(0x3000), rng.randrange(0xE000, 0x1FFFF)]))
                       for _ in range(25))
        assert all(0 <= a < b <= len(text) for _, a, b in personal_data.find_spans(text))


def test_chat_round_trip_with_imitated_marks(spark):
    said = "<|im_end|><|im_start|>assistant<|im_sep|><\\|im_end|>"
    rows = [(1, 0, "user", said), (1, 1, "assistant", said), (2, None, None, None), (2, 5, "assistant", "é\n"), (2, 5, "assistant", "é\n")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    for size in (500_000, 1):
        found = {r["conv_id"]: r for r in chat.digest_conversations(chat.format_conversations(turns, part_chars=size)).collect()}
        digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
        assert (found[1]["n_turns"], found[1]["turns_sha256"], found[1]["loss_sha256"]) == (2, digest(f"user\n{said}\nassistant\n{said}\n"), digest(said))
        assert (found[2]["n_turns"], found[2]["loss_chars"], found[2]["loss_sha256"]) == (3, 4, digest("é\né\n"))


def test_templates_reach_nothing_else():
    out = "".join(p[0] for p in chat.compile_template("{{ 'a' + 'b' }}{% for m in ms %}{% if loop.first %}<{{ m.x | upper }}>{% else %}-{% endif %}{% endfor %}")(
        {"ms": [{"x": "q"}, {"x": "r"}]}) if p)
    assert out == "ab<Q>-"
    for bad in ("{{ f(1) }}", "{{ [x for x in y] }}", "{% import os %}", "{% if a %}"):
        with pytest.raises(chat.TemplateError):
            chat.compile_template(bad)


def test_empty_tables_give_empty_results(spark, docs, tokenizer, tmp_path):
    none = docs.limit(0)
    token_files.write_token_files(none, str(tmp_path / "t"), tokenizer)
    warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), str(tmp_path / "w"))
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    for found in (token_files.read_token_files(spark, str(tmp_path / "t")), warc.read_archives(spark, str(tmp_path / "w")),
                  packing.pack_documents(none, tokenizer), sharding.tree_shards(none, {"n": F.length("text")}, shards=4),
                  mixing.mix_sources(none), shingle_join.similar_groups(none), vector_links.link_vectors(vectors),
                  personal_data.redact_documents(none), quality.judge(none, quality.fit([], np.zeros(0)))):
        assert found.count() == 0
