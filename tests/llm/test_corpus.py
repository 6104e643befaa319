"""The corpus operators against plain versions of the same work, on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import tiktoken

import corpus_pipeline
from roadlake.llm import (byte_bpe, chat, common, exact_dedup, language_model, packing, quality, sanitise, secrets,
                          shingle_join, vector_dedup)

RANKS = common.tokenizer_file("byte_bpe_50k.tiktoken") if "TOKENIZER_DIR" in os.environ else ""
WORDS = [a + b for a in ("ka", "lo", "mi", "ter", "su", "ven") for b in ("ra", "do", "ne", "shi", "po", "lum", "x")]


def prose(seed: int, words: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choices(WORDS, k=words)).capitalize() + "."


def changed(text: str, seed: int, share: float) -> str:
    pick = random.Random(seed)
    return " ".join(f"new{seed}{k}" if pick.random() < share else w for k, w in enumerate(text.split(" ")))


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    base = prose(1, 300)
    near = [changed(base, seed, share) for seed, share in enumerate((0.005, 0.01, 0.02, 0.03, 0.05, 0.08) * 4)]
    own = [prose(seed, 3 + seed * 7) for seed in range(100, 125)]
    odd = [None, "", " \n\t", "one", "One", "one two three", "a  b\tc\nd e", "a b c d e", "é😀 ", "x" * 5000, prose(7, 20000)]
    return [base, base, *near, *own, *odd, "a b c d e", base.upper(), None, own[3]]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(k, text, "en", None if k % 3 else "src/app", 5, "mine") for k, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, digest string").repartition(3)


def test_exact_copies(docs, texts):
    plain = [hashlib.sha256(re.sub(r"[\x20\x09-\x0D]+", " ", text or "").encode()).digest() for text in texts]
    for row in exact_dedup.copy_decisions(docs).collect():
        same = [k for k, digest in enumerate(plain) if digest == plain[row.doc_id]]
        assert (row.keep_id, row.group_size, row.kept, bytes(row.digest)) == (same[0], len(same), row.doc_id == same[0], plain[row.doc_id])
    left = exact_dedup.deduplicate(docs)
    assert left.columns == docs.columns
    assert sorted(row.doc_id for row in left.collect()) == sorted({plain.index(digest) for digest in plain})


def test_repeated_and_missing_ids_leave_one_row_of_a_text(spark):
    rows = [(None, "a b"), (3, "a b"), (3, "a b"), (None, "c"), (None, "c"), (4, None)]
    left = exact_dedup.deduplicate(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(str, left.collect())) == sorted(["Row(doc_id=3, text='a b')", "Row(doc_id=None, text='c')", "Row(doc_id=4, text=None)"])


def test_frequent_values_are_never_lost():
    values = np.random.default_rng(5).permutation(np.concatenate([np.full(400, 7), np.full(300, 9), np.arange(1000, 1900)]))
    summary = common.FrequentValues(10)
    for part in np.array_split(values, 13):
        summary.add(part)
    found = dict(zip(summary.values.tolist(), summary.counts.tolist()))
    assert len(found) <= 10
    assert 400 - 1600 / 11 <= found[7] <= 400 and 300 - 1600 / 11 <= found[9] <= 300


def _groups(nodes, links):
    root = {node: node for node in nodes}
    for a, b in links:
        a, b = root[a], root[b]
        root = {node: min(a, b) if r in (a, b) else r for node, r in root.items()}
    return root


def test_near_duplicates_match_all_pairs(docs, texts, monkeypatch):
    def plain(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return {tuple(words[k:k + 5]) for k in range(max(len(words) - 4, 1))} if words else set()

    sets = list(map(plain, texts))
    links = [(a, b) for a, b in combinations(range(len(sets)), 2)
             if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    want = _groups(range(len(sets)), links)
    assert len(links) > 50
    for block in (shingle_join.BLOCK_SHINGLES, 1000):  # once in one task, once cut into blocks
        monkeypatch.setattr(shingle_join, "BLOCK_SHINGLES", block)
        found = {row.doc_id: (row.n_shingles, row.component_id) for row in shingle_join.near_duplicate_groups(docs).collect()}
        assert found == {k: (len(sets[k]), want[k]) for k in want}


def test_similar_sets_share_signatures():
    pick, none = np.random.default_rng(1), np.zeros(0, np.uint64)
    for size in (4, 9, 30, 90, 400, 3000):
        for _ in range(30):
            features = np.unique(pick.integers(0, 2 ** 63, size * 2).astype(np.uint64))
            drop = size // 7
            a, b = features[:size], features[drop:size + drop]
            assert 100 * (size - drop) >= 75 * (size + drop)
            assert np.intersect1d(shingle_join.signatures(a, none), shingle_join.signatures(b, none)).size


def test_short_texts_with_a_common_opening_always_share_signatures():
    pick = np.random.default_rng(2)
    for size in (4, 5, 8, 20, 63):
        for _ in range(1000):
            features = pick.integers(0, 2 ** 63, size).astype(np.uint64)
            common, shorter = np.sort(features[:size // 2]), features[:-(size // 4)]
            assert np.intersect1d(shingle_join.signatures(np.sort(features), common), shingle_join.signatures(np.sort(shorter), common)).size


def test_tokens_match_the_tokenizer_and_decode_again(docs, texts):
    encoder = tiktoken.Encoding("ranks", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=byte_bpe.load_ranks(RANKS), special_tokens={})
    encoded = byte_bpe.encode_documents(docs, RANKS)
    for row in byte_bpe.decode_documents(encoded, RANKS).collect():
        assert row.text == (texts[row.doc_id] or "")
        assert row.ids == encoder.encode_ordinary(row.text)


def test_transducer_on_odd_pieces():
    ranks = byte_bpe.load_ranks(RANKS)
    encoder = tiktoken.Encoding("ranks", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    cache = byte_bpe._stretch_encoder(RANKS)
    pick = random.Random(3)
    odd = ["".join(pick.choices("ab \n\t'sé \x1c\x85😀0½_-=", k=40)) for _ in range(500)] + ["a" * 9000, "ab" * 5000, "=-" * 5000, "  \n x ", "it's 'll"]
    for text in odd:
        assert np.frombuffer(cache.ids(text), "<u4").tolist() == encoder.encode_ordinary(text), repr(text[:60])


def test_new_words_are_encoded_side_by_side():
    ranks = byte_bpe.load_ranks(RANKS)
    encoder = tiktoken.Encoding("ranks", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    transducer, pick = byte_bpe.Transducer(ranks), random.Random(5)
    words = ["".join(pick.choices("abdeéhinorst漢字\0\x01", k=pick.randint(1, 60))) for _ in range(3000)]
    ids, ends = transducer.encode_all(words)
    assert [part.tolist() for part in np.split(ids, ends[:-1])] == [encoder.encode_ordinary(word) for word in words]
    assert not transducer.moves  # no word needed states of its own
    long = ["or", "ab" * 300, "é", "x" * 256, "x" * 257]
    ids, ends = transducer.encode_all(long)
    assert [part.tolist() for part in np.split(ids, ends[:-1])] == [encoder.encode_ordinary(word) for word in long]
    with pytest.raises(KeyError):
        byte_bpe.Transducer({b"a": 0, b"b": 1}).encode_all(["abc"])


def test_texts_around_the_number_encoded_together(monkeypatch):
    encoder = tiktoken.Encoding("ranks", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=byte_bpe.load_ranks(RANKS), special_tokens={})
    cache = byte_bpe.StretchCache(byte_bpe._stretch_encoder(RANKS).encode)
    monkeypatch.setattr(cache, "TOGETHER", 5)
    monkeypatch.setattr(cache, "MOST", 8)
    texts = ["", "a b", "one two three four five six seven eight  nine\n", "", " c d e", "f g h", "1 2 3 4 5", " "]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in cache.all_ids(texts)] == [encoder.encode_ordinary(text) for text in texts]


def test_decoder_keeps_unfinished_characters():
    decoder = byte_bpe.StreamingDecoder({bytes([k]): k for k in range(256)})
    steps = [decoder.feed([byte]) for byte in "é😀".encode()]
    assert steps == ["", "é", "", "", "", "😀"] and decoder.finish() == ""
    assert decoder.feed([0xC3]) == "" and decoder.finish() == "�"


def test_decoder_takes_whole_arrays():
    decoder = byte_bpe.StreamingDecoder({bytes([k]): k for k in range(128)} | {b"ab": 128, b"\xc3": 130})
    ids = pa.array([128, 99, 130] * 3, pa.int32())
    assert decoder.feed(ids[:2]) == "abc" and decoder.feed(ids[3:5]) == "abc" and decoder.feed(ids[:0]) == ""
    for unknown in (129, 131):
        with pytest.raises(LookupError):
            decoder.feed([unknown])


def test_packing_is_gapless_and_tight(docs, texts):
    encoder = tiktoken.Encoding("ranks", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=byte_bpe.load_ranks(RANKS), special_tokens={})
    sizes = [len(encoder.encode_ordinary(text or "")) + 1 for text in texts]
    sequences, pieces = {}, {}
    for row in packing.pack_documents(docs, RANKS).collect():
        sequences.setdefault(row.sequence_id, []).append((row.offset, row.length))
        pieces.setdefault(row.doc_id, []).append((row.piece, row.start, row.length))
    for placed in sequences.values():
        ends = np.cumsum([length for _, length in sorted(placed)])
        assert [offset for offset, _ in sorted(placed)] == [0, *ends[:-1]] and ends[-1] <= 2048
    for doc_id, parts in pieces.items():
        parts.sort()
        assert [start for _, start, _ in parts] == [0, *np.cumsum([n for *_, n in parts])[:-1]]
        assert sum(n for *_, n in parts) == sizes[doc_id] and all(n == 2048 for *_, n in parts[1:])
    assert len(pieces) == len(texts) and len(sequences) <= _best_fit([n for parts in pieces.values() for *_, n in parts])


def _best_fit(lengths):
    """Sequences that the longest-first best-fit rule needs."""
    gaps = []
    for length in sorted(lengths, reverse=True):
        gap = min((gap for gap in gaps if gap >= length), default=None)
        if gap is None:
            gaps.append(2048 - length)
        else:
            gaps[gaps.index(gap)] = gap - length
    return len(gaps)


def test_packing_many_lengths_leaves_little_room():
    lengths = -np.sort(-np.clip(np.random.default_rng(6).lognormal(6, 1, 20000).astype(int), 1, 2048))
    used = packing.sum_of_squares(lengths, 2048)
    assert np.bincount(used, lengths).max() <= 2048 and used.max() + 1 <= 1.002 * lengths.sum() / 2048


def test_identifiers_match_the_plain_forms(spark):
    forms = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
             "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}

    def valid(kind, value):
        digits = re.sub("[^0-9]", "", value)
        luhn = sum(sum(divmod(int(d) * (1 + k % 2), 10)) for k, d in enumerate(reversed(digits))) % 10 == 0
        return {"email": True, "ip": kind != "ip" or all(int(part) <= 255 for part in value.split(".")),
                "card": 13 <= len(digits) <= 19 and luhn, "phone": 9 <= len(digits) <= 15}[kind]

    pick = random.Random(2)  # made-up numbers and addresses
    rows = ["".join(pick.choices("ab@.+-_ 0123456789()é😀", weights=[2, 2, 2, 4, 1, 1, 1, 2, *[2] * 10, 1, 1, 1, 1], k=120)) for _ in range(300)]
    rows += ["a@b.c_d@e.f", "1.2.3.4.5.6.7.8 999.1.1.1 001.2.3.0255", "4111 1111 1111 1111 x 4111-1111-1111-1112", "+1 (499) 555-6503).", "9" * 9000, "", None]
    found = sanitise.find_personal_data(spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string"))
    for row in found.collect():
        want = [(kind, *m.span()) for kind, form in forms.items() for m in re.finditer(form, rows[row.doc_id] or "") if valid(kind, m[0])]
        assert [(s.kind, s.start, s.end) for s in row.identifiers] == want


def test_terms_that_give_an_identifier_away_are_masked(spark):
    # Made-up person and address: the surname always stands beside the address, the other words occur everywhere.
    rows = [f"{prose(k, 5)[:-1]} Quillfeather ann@example.org {prose(k + 50, 5)}" for k in range(4)] + [prose(k, 60) for k in range(100, 140)]
    masked = [r.text for r in sanitise.sanitise(spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")).orderBy("doc_id").collect()]
    assert masked[:4] == [row.replace("Quillfeather ann@example.org", "<term> <email>") for row in rows[:4]]
    assert masked[4:] == rows[4:]


def test_revealing_terms_are_masked_far_from_the_identifier_and_in_other_texts(spark):
    # Made-up person and address: the short name stands far from the address, and once in a text without it.
    rows = [f"Oz {prose(k, 40)} ann@example.org {prose(k + 50, 5)}" for k in range(6)] + [f"{prose(9, 20)} OZ, oz Ozra"]
    rows += [prose(k, 60) for k in range(100, 300)]
    frame = spark.createDataFrame([*enumerate(rows), (None, rows[0]), (None, rows[0])], "doc_id long, text string")
    masked = [r.text for r in sanitise.sanitise(frame).orderBy("doc_id").collect()]
    want = [row.replace("Oz ", "<term> ").replace("ann@example.org", "<email>") for row in rows[:6]]
    assert masked == [want[0], want[0], *want, f"{prose(9, 20)} <term>, <term> Ozra", *rows[7:]]


def test_chat_round_trip(spark):
    # Made-up turns, some with the template's own control strings and backslashes.
    said = ["<turn>user<text>", "</turn>", "\\<\\[", "</s>[INST] ok", "", None, "é\n"]
    rows = [(c, t, ("user", "assistant", None)[(c + t) % 3], said[(c * t) % 7]) for c in range(9) for t in range(c + 1)]
    turns = spark.createDataFrame([*rows, rows[4]], "conv_id long, turn long, role string, text string")
    digests = {row.conv_id: row for row in chat.conversation_digests(chat.format_conversations(turns)).collect()}
    for c in range(9):
        own = sorted((t, role or "", text or "") for i, t, role, text in [*rows, rows[4]] if i == c)
        learned = "".join(text for _, role, text in own if role == "assistant")
        assert digests[c].turns_sha256 == hashlib.sha256("".join(f"{r}\n{x}\n" for _, r, x in own).encode()).hexdigest()
        assert (digests[c].loss_chars, digests[c].loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())


def test_templates_are_folded_and_closed():
    render = chat.compile_template("{% for message in messages %}{% if loop.first %}<{{ 'a' + 'b' }}>{% elif loop.last %}!{% else %}-{% endif %}{% endfor %}")
    assert "".join(text for text, _ in render([("user", "x")] * 4)) == "<ab>--!"
    assert chat.fold(("+", ("text", "a"), ("text", "b"))) == ("text", "ab")
    for bad in ("{{ message.__class__ }}", "{{ open('x') }}", "{% import os %}", "{% if 'a' %}"):
        with pytest.raises(ValueError):
            chat.compile_template(bad)


def test_vectors_match_all_pairs(spark):
    pick = np.random.default_rng(4)
    base = pick.normal(size=(60, 16))
    vectors = [*base, *(base[:40] + pick.normal(size=(40, 16)) * 0.15), base[0], base[0] * 2]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [float("inf")] + [1.0] * 15, [1.0, 2.0]]
    rows = [(k, [float(x) for x in v], k % 2) for k, v in enumerate(vectors)] + [(200 + k, v, 0) for k, v in enumerate(odd)] + [(300, list(map(float, base[0])), None)]
    found = {r.vec_id: r for r in vector_dedup.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    unit = [v / np.linalg.norm(v) for v in vectors]
    links = {(a, b) for a, b in combinations(range(len(unit)), 2) if a % 2 == b % 2 and unit[a] @ unit[b] >= 0.93}
    counted = sum(found[k].n_links for k in range(len(unit)))
    assert 0.9 * 2 * len(links) <= counted <= 2 * len(links) and len(links) > 10
    assert all(found[k].n_links == 0 and found[k].component_id == k for k in (*range(200, 207), 300))


def test_links_within_a_full_cell_count_once(spark, monkeypatch):
    monkeypatch.setattr(vector_dedup, "BLOCK", 40)
    pick = np.random.default_rng(5)
    base = pick.normal(size=16)
    rows = [(k, [float(x) for x in base + pick.normal(size=16) * 1e-5], k % 3 // 2, "mine") for k in range(330)]
    found = vector_dedup.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int, cell string")).collect()
    assert {(r.vec_id % 3 // 2, r.n_links, r.component_id) for r in found} == {(0, 219, 0), (1, 109, 2)} and len(found) == 330


def test_quality_and_language_model_tell_prose_from_junk(spark):
    good = [prose(k, 40 + k) for k in range(150)]
    junk = [" | ".join(prose(k, 40).split()) for k in range(10)] + [" ".join(w.upper() + "!!" for w in prose(k, 40).split()) for k in range(10)]
    junk += [" ".join(w for w in prose(k, 6).split() for _ in range(8)) for k in range(10)]
    frame = spark.createDataFrame(list(enumerate([*good, *junk, None, ""])), "doc_id long, text string")
    kept = {row.doc_id for row in quality.keep_good(frame).collect()}
    assert len(kept & set(range(150))) >= 148 and len(kept - set(range(150))) <= 2
    scores = {r.doc_id: r.difference for r in language_model.score_documents(frame, frame.where("doc_id < 150")).collect()}
    assert len(scores) == 182 and max(scores[k] for k in range(150)) < min(scores[k] for k in range(150, 170))


def test_training_texts_are_picked_from_tables_of_any_size(spark, monkeypatch):
    monkeypatch.setattr(quality, "TRAINING_ROWS", 5)
    many = spark.range(10_000_000).selectExpr("id as doc_id", "'a b' as text")
    assert 1 <= quality.training_texts(many, 10_000_000).count() <= 5
    same = spark.range(50).selectExpr("1L as doc_id", "'a b' as text")
    assert quality.training_texts(same, 50).isEmpty() and quality.train(same).any()


def test_secrets_by_held_out_findings(spark):
    pick = random.Random(8)  # made-up keys
    keys = ["".join(pick.choices("0123456789abcdef", k=40)) for _ in range(60)]
    rows = [(k, f'{prose(k, 12)} token = "{key}" {"".join(pick.choices(WORDS, k=6))} {prose(k + 100, 9)}', None) for k, key in enumerate(keys)]
    docs = spark.createDataFrame([*rows, (99, None, "x")], "doc_id long, text string, source string")
    found = common.stored(secrets.candidates(docs, secrets.frequent_words(docs)), "found")
    rated = secrets.keep_likely_secrets(found, secrets.label_findings(found.where("doc_id < 30"))).where("doc_id >= 30").collect()
    assert {r.value for r in rated if r.is_secret} == set(keys[30:]) and len(rated) == 60


def test_short_passwords_and_keys_inside_runs_are_candidates():
    # Made-up passwords and keys.
    issued, run = "AKIA" + "Q7" * 8, "aB3" * 8
    text = f'password = "Winter 2026!" KEY={issued} x/{issued}/y {{"passwd": \'p"1\', "n": 2}} DB_PASSWORD=a;b, SOME_LONG_VARIABLE={run}== secret: patience'
    found = [(text[a:b], issued, named) for a, b, issued, named in secrets.spans(text)]
    assert found == [("Winter 2026!", False, True), (issued, True, False), (issued, True, False), ('p"1', False, True), ("a;b", False, True),
                     ("SOME_LONG_VARIABLE", False, False), (run + "==", False, False), ("patience", False, None)]


def test_pipeline_stages_take_empty_and_odd_documents(spark, docs, tmp):
    for frame in (docs.select("doc_id", "text", "lang", "source", "n_chars"), docs.where("false")):
        kept = frame
        for _, stage in corpus_pipeline.STAGES:
            before, kept = kept, common.stored(stage(spark, kept, tmp), "stage")
            assert stage is corpus_pipeline.pack or kept.columns == before.columns
        assert kept.isEmpty() == frame.isEmpty()


def test_empty_tables(docs):
    none = docs.where("false")
    assert exact_dedup.copy_decisions(none).isEmpty() and shingle_join.near_duplicate_groups(none).isEmpty()
    assert byte_bpe.encode_documents(none, RANKS).isEmpty() and language_model.score_documents(none, none).isEmpty()
    found = secrets.candidates(none, secrets.frequent_words(none))
    assert secrets.keep_likely_secrets(found, secrets.label_findings(found)).isEmpty()


def test_texts_picked_by_id(spark):
    docs = spark.createDataFrame([(1, "a"), (2, None), (2, "b"), (None, "c"), (3, "d")], "doc_id long, text string")
    ids = spark.createDataFrame([(2, 1), (2, 1), (None, 1), (9, 1)], "doc_id long, text long")
    assert sorted(map(tuple, language_model.with_ids(docs, ids).collect()), key=str) == [(2, "b"), (2, None)]
