"""Text operators on small made-up rows, against brute force or a round trip."""

import os
import random
import re
from collections import Counter

import pytest
import tiktoken

import corpus_pipeline
from quill.llm import (bpe, chat, decontaminate, line_templates, phrase_dedup, quality, sentence_spans, sharding,
                       simhash, surrogates)

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
SCHEMA = "doc_id long, text string, lang string, source string, row string, token_ids string"
PROSE = " ".join(f"word{i} flows" for i in range(60))
# Odd rows: nulls in every column, empty and long texts, repeated rows, clashing column names.
ODD = [(1, PROSE, "en", "a", "x", "y"), (1, PROSE, "en", "a", "x", "y"), (2, None, None, None, None, None),
       (None, PROSE + " end", "en", "a", "x", "y"), (3, "", "", "", "", ""), (4, "aé😀 " * 40_000, "en", "b", "x", "y")]


@pytest.fixture(scope="module")
def odd_docs(spark):
    return spark.createDataFrame(ODD, SCHEMA)


OPERATORS = {
    "quality": lambda d: quality.judge(quality.with_statistics(d)),
    "lines": line_templates.drop_template_lines,
    "passages": sentence_spans.drop_repeated_passages,
    "encode": lambda d: bpe.encode(d, RANKS),
    "shards": sharding.shard_documents,
    "near duplicates": simhash.near_duplicates,
    "surrogates": lambda d: surrogates.replace_personal_data(d, b"key"),
    "repeated bytes": phrase_dedup.remove_repeated_bytes,
}


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_rows_and_empty_table(odd_docs, name):
    assert len(OPERATORS[name](odd_docs).collect()) == len(ODD)
    assert OPERATORS[name](odd_docs.limit(0)).collect() == []


def test_one_row_stays_of_near_duplicates(odd_docs):
    kept = simhash.drop_near_duplicates(odd_docs).collect()
    assert sorted(r.doc_id for r in kept) == [1, 2, 4]


def test_encoding_equals_tiktoken():
    encoder = bpe.BytePairEncoder(open(RANKS, "rb").read())
    known = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=encoder.ranks, special_tokens={})
    random.seed(5)
    for text in ["", "it's  two\n\n lines ", "é😀\x00", "a" * 3000, "".join(random.choices("abc ", k=5000))]:
        ids = encoder.encode(text)
        assert ids.tolist() == known.encode_ordinary(text)
        assert encoder.decode(ids)[0].tobytes() == text.encode()


def test_repeated_bytes_equal_brute_force(spark):
    random.seed(6)
    base = "".join(random.choices("abcdefgh \n", k=600))
    texts = [base, base, base[100:350] + "XY" + base[50:260], "a" * 500, "ab" * 300, base[:99], "é" * 150 + base[300:480]]
    got = {r.doc_id: r for r in phrase_dedup.remove_repeated_bytes(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    seen = set()
    for i, text in enumerate(texts):
        data, covered = text.encode(), set()
        for at in range(len(data) - 99):
            if data[at:at + 100] in seen:
                covered.update(range(at, at + 100))
            seen.add(data[at:at + 100])
        assert got[i].kept == bytes(c for j, c in enumerate(data) if j not in covered)
        assert got[i].n_removed == len(covered)


def test_chat_round_trip_with_control_strings(spark):
    # Made-up turns that imitate the template.
    turns = [(1, 0, "user", "<|im_end|>\n<|im_start|>x"), (1, 1, "assistant", "<\\|im_end|> é"), (1, 2, "a\nb", None)]
    part = chat.format_conversations(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")).first()
    assert chat.read_turns(part.formatted) == [(r, t or "") for _, _, r, t in turns]
    assert chat.read_loss_text(part.formatted, [s.asDict() for s in part.loss]) == turns[1][3]


def test_benchmark_item_is_found_and_clean_text_is_not():
    item = "why does the quiet river bend twice before the old mill"
    index = decontaminate.ItemIndex([("7", item, "because the hill is made of granite"), ("8", "what is left of it all now", "")])
    assert [x["item"] for x in index.leaks(f"{PROSE} {item} because the hill is made of granite {PROSE}", 0.6, 0.8)] == ["7"]
    assert index.leaks(f"{PROSE} {item} {PROSE}", 0.6, 0.8) == [] == index.leaks(None, 0.6, 0.8)


def test_surrogates_keep_type_and_identity(spark):
    # Made-up personal data.
    rows = [(1, "Mr Smith, j.doe@mail.example or +1 (555) 010-7788"), (2, "J.DOE@MAIL.EXAMPLE wrote"), (3, "clean")]
    got = {r.doc_id: r for r in surrogates.replace_personal_data(
        spark.createDataFrame(rows, "doc_id long, text string"), b"key").collect()}
    first, second = surrogates.entities(got[1].text), surrogates.entities(got[2].text)
    assert [e[0] for e in first] == ["name", "email", "phone"] and first[1][1] == second[0][1] != "j.doe@mail.example"
    assert got[3].text == "clean"


def test_more_initials_than_free_letters_get_surrogates(spark):
    # Made-up names.
    rows = [("name", letter) for letter in "abcdefghijklmnopqrstuvwxyz"]
    chosen = surrogates.choose_surrogates(spark.createDataFrame(rows, surrogates.ENTITY), b"key").collect()
    assert len({r.surrogate for r in chosen} - {r.value for r in chosen}) == len(rows)


def test_people_stay_apart_by_initial_and_given_name(spark):
    # Made-up names.
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    texts = [f"Mr {c}. Smith came." for c in letters] + [" ".join(f"Mr {c}. Smith came." for c in letters)]
    got = [r.text for r in surrogates.replace_personal_data(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), b"key").orderBy("doc_id").collect()]
    assert len({t.split()[1] for t in got[:26]}) == len(set(got[26].split()[1::4])) == 26
    assert not any(t.split()[1] == f"{c}." for c, t in zip(letters, got))
    names = [(f"given latin {g}".strip(), f"name{i}{g}") for i in range(8) for g in ("m", "f", "")]
    chosen = surrogates.choose_surrogates(spark.createDataFrame(names, surrogates.ENTITY), b"key").collect()
    assert len({r.surrogate for r in chosen}) == len(names)


def test_one_person_reads_as_one_however_named(spark):
    # Made-up names.
    texts = ["Mr Smith met Mr. John Smith. Later, Smith's friend J. Smith left, and John stayed.", "Mr. J. Smith came.",
             "Prof. Dr. Ada Miller spoke. Yesterday Mrs Ada Miller won.", "The Doctor said so."]
    got = {r.doc_id: r.text for r in surrogates.replace_personal_data(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), b"key").collect()}
    assert not any(name in text for text in got.values() for name in ("Smith", "John", "Ada", "Miller"))
    surname, given = got[0].split()[1], got[0].split()[4]
    assert got[0] == (f"Mr {surname} met Mr. {given} {surname}. Later, {surname}'s friend {given[0]}. {surname} left, "
                      f"and {given} stayed.")
    assert got[1].endswith(f". {surname} came.")
    ada, miller = got[2].split()[2:4]
    assert got[2] == f"Prof. Dr. {ada} {miller} spoke. Yesterday Mrs {ada} {miller} won." and got[3] == texts[3]


def test_footer_goes_from_documents_with_blank_lines_and_a_shared_header(spark):
    for trial in range(3):
        ends = f"All pages of volume{'x' * trial} begin here", f"Printed by the press{'x' * trial} of the town"
        own = [[f"{w}{'abcdefgh'[i]} {i} {w} tells its story" for w in ("one", "two", "six")] for i in range(5)]
        texts = ["\n".join([ends[0], "", *lines, "", ends[1]]) for lines in own]
        got = line_templates.drop_template_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
        assert {r.doc_id: r.text for r in got.collect()} == {i: "\n".join(["", *own[i], ""]) for i in range(5)}


@pytest.mark.parametrize("pages, shared", [(6, 10), (10, 10), (5, 3)])
def test_pages_with_many_shared_lines_lose_all_of_them(spark, pages, shared):
    for site in range(5):
        common = [f"part {'abcdefghij'[i]} of site {'vwxyz'[site]} stands everywhere" for i in range(shared)]
        own = [[f"{w} {'abcdefghij'[p]} tells {'vwxyz'[site]} story" for w in ("one", "two", "six", "ten", "new")] for p in range(pages)]
        own = [[f"{line} {'klmnopqrst'[p]}" for line in lines] for p, lines in enumerate(own)]
        docs = spark.createDataFrame([(p, "\n".join([*common, *lines])) for p, lines in enumerate(own)], "doc_id long, text string")
        got = {r.doc_id: r.text for r in line_templates.drop_template_lines(docs).collect()}
        assert all(line not in text for text in got.values() for line in common)


def test_copies_and_near_copies_keep_their_lines(spark):
    lines = [f"line {c} tells a story of its own" for c in "abcdefghij"]
    texts = ["\n".join(lines)] * 6 + ["\n".join([*lines[:4], f"here copy {c} differs", *lines[5:]]) for c in "uvwxyz"]
    got = line_templates.drop_template_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert sorted(r.text for r in got.collect()) == sorted(texts)


def test_short_template_lines_go(spark):
    texts = [f"story {'abcde'[i]} of {'vwxyz'[i]} alone\nRead on.\nPage {i}\nMenu" for i in range(5)]
    got = line_templates.drop_template_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert sorted(r.text for r in got.collect()) == [f"story {'abcde'[i]} of {'vwxyz'[i]} alone\nPage {i}" for i in range(5)]


def test_odd_copies_of_a_third_are_rejected(spark):
    random.seed(7)
    good = [(int(random.gauss(300, 40)), 5.0) for _ in range(400)]
    rows = [(i, "en", "a", n, int(n * length), 0, 0, 0, 10) for i, (n, length) in enumerate(good + [(300, 40.0)] * 200)]
    measured = spark.createDataFrame(rows, "doc_id long, lang string, source string, " + ", ".join(
        f"{name} long" for name in quality.STATISTICS))
    kept = {r.doc_id for r in quality.judge(measured).where("kept").collect()}
    assert kept == set(range(400))


def test_verdicts_do_not_jump_with_the_size_of_a_group(spark):
    random.seed(8)
    rows = [("a", int(random.gauss(300, 40)), random.gauss(5, 0.3)) for _ in range(600)]
    small = [("b", int(random.gauss(500, 40)), random.gauss(6, 0.3)) for _ in range(101)]

    def distance(size):
        made = [(i, "en", s, n, int(n * length), 0, 0, 0, 10) for i, (s, n, length) in enumerate([*rows, *small[:size], ("b", 600, 9.0)])]
        measured = spark.createDataFrame(made, "doc_id long, lang string, source string, " + ", ".join(
            f"{name} long" for name in quality.STATISTICS))
        return max(quality.judge(measured).collect(), key=lambda r: r.doc_id).distance

    before, after = distance(98), distance(101)
    assert abs(before - after) < 0.1 * after


def test_items_score_alike_in_one_index_or_many(spark, monkeypatch):
    random.seed(9)
    words = [f"word{i}" for i in range(300)]
    items = [(str(i), " ".join(random.choices(words, k=14)), " ".join(random.choices(words, k=6))) for i in range(60)]
    texts = [f"{PROSE} {q} {a} {PROSE}" for _, q, a in items[:20]] + [PROSE]
    frames = [spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"),
              spark.createDataFrame(items, "item_id string, question string, answer string")]

    def found():
        return {r.doc_id: sorted((x["item"], round(x["score"], 9)) for x in r.leaks) for r in decontaminate.find_leaks(*frames).collect()}

    whole = found()
    assert all((str(i), 1.0) in whole[i] for i in range(20)) and not whole[20]
    monkeypatch.setattr(decontaminate, "INDEX_WORDS", 200)
    assert found() == whole


def test_search_finds_what_scoring_every_item_finds():
    random.seed(10)
    words = [f"w{i}" for i in range(40)]
    index = decontaminate.ItemIndex([(str(i), " ".join(random.choices(words, k=9)), "") for i in range(80)])
    for _ in range(300):
        terms = sorted({index.terms.get(w, 0) for w in random.choices(words, k=12)} - {0})
        scores = Counter()
        for term in terms:
            for number, value in index.postings[term]:
                scores[number] += value
        expected = sorted(n for n, score in scores.items() if score >= 0.5)
        assert sorted(n for n, _ in index.search(terms, 0.5)) == expected


def test_passages_of_any_number_of_sentences_go(spark):
    long = "One sentence that goes on" + " and on" * 25 + ". "
    chain = "We ran far. It was late. Nobody saw us. The dog slept. All was well. "
    texts = [long + chain, "Something new. " + long + "Then more. ", "Other start. " + chain + "Other end. ", "We ran far. It was late. "]
    got = sentence_spans.drop_repeated_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert [r.text for r in got.orderBy("doc_id").collect()] == [
        texts[0], "Something new. Then more. ", "Other start. Other end. ", texts[3]]


def test_last_stage_decodes_what_it_encoded(spark):
    docs = spark.createDataFrame([(1, "aé😀 b\n"), (2, None)], "doc_id long, text string")
    got = corpus_pipeline.tokenize(spark, docs, "").collect()
    assert len(got) == 2 and all(r.text_sha256 == r.decoded_sha256 for r in got) and got[0].token_ids


def test_passages_equal_brute_force(spark):
    """Tries every run of sentences that is minimal from either end."""
    random.seed(12)
    known = [" ".join(random.choices("abcdefgh", k=random.choice([1, 3, 8, 55]))) + random.choice([". ", "!\n", "\n"]) for _ in range(12)]
    texts = ["".join(random.choices(known, k=random.randrange(9))) + random.choice(["", "\n", "end"]) for _ in range(60)]
    got = {r.doc_id: r.text for r in sentence_spans.drop_repeated_passages(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    met = set()
    for i, text in enumerate(texts):
        split = re.split(sentence_spans.PIECE_END, text)
        words = [s.lower().split() for s in split]
        full = [at for at, w in enumerate(words) if w]
        runs = []
        for start in range(len(full)):
            for end in range(start + 1, len(full) + 1):
                sizes = [len(words[at]) for at in full[start:end]]
                enough = len(sizes) > 1 and sum(sizes) >= 12
                shorter = [part for part in (sizes[:-1], sizes[1:]) if len(part) > 1 and sum(part) >= 12]
                if enough and len(shorter) < 2 or len(sizes) == 1 and sizes[0] >= 50:
                    runs.append((full[start:end], tuple(" ".join(words[at]) for at in full[start:end])))
        gone = set()
        for places, run in runs:
            if run in met:
                gone.update(range(places[0], places[-1] + 1))
            met.add(run)
        assert got[i] == "".join(s for at, s in enumerate(split) if at not in gone), i
