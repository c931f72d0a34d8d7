"""The corpus operators on small tables that the tests build; all texts are made up for the tests."""

import hashlib
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from inkflow.llm.decontamination import benchmark_passages, documents_without_passages
from inkflow.llm.fingerprints import edit_distance, edited_fingerprints, likeness
from inkflow.llm.jaccard_join import jaccard_classes, without_near_duplicates
from inkflow.llm.language_id import documents_in_known_languages, identify_languages
from inkflow.llm.main_text import extract_main_text, main_text, match, merge, read_tree, write_tree
from inkflow.llm.mixing import mix_sources, mixed_documents
from inkflow.llm.repeated_passages import repeated_passages
from inkflow.llm.sharding import minimax_cuts, shard_documents
from inkflow.llm.token_files import compress, decode, expand
from inkflow.llm.toxicity import score_toxicity

COLUMNS = "doc_id long, text string, lang string, source string, rank string"


def sentence(rng, words, vocabulary="red green blue stone river cloud paper light north winter garden copper".split()):
    return " ".join(f"{rng.choice(vocabulary)}{rng.randrange(40)}" for _ in range(words))


@pytest.fixture(scope="module")
def documents(spark):
    """Short, long, near-equal and repeated texts, nulls, and a column named like an operator's own."""
    rng = random.Random(3)
    base = [sentence(rng, n) for n in (1, 2, 3, 9, 12, 15, 25, 40, 80, 300, 4000)]
    texts = base + base[:4] + [None, "", " \n "]
    for text in base[4:]:
        words = text.split()
        for share in (0.01, 0.03):
            changed = words.copy()
            for _ in range(max(1, int(share * len(words)))):
                changed[rng.randrange(len(words))] = "other"
            texts.append(" ".join(changed))
    rows = [(i, t, "en" if i % 2 else None, ("a", "b", None)[i % 3], "x") for i, t in enumerate(texts)]
    rows += [rows[0], (None, "no id here", None, None, None)]
    return spark.createDataFrame(rows, COLUMNS)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], COLUMNS)


@pytest.mark.parametrize("percent, width", [(90, 3), (80, 5), (60, 1)])
def test_jaccard_classes_match_all_pairs(documents, percent, width):
    rows = [(r["doc_id"], r["text"]) for r in documents.where("doc_id is not null").collect()]
    sets = []
    for _, text in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(w[i : i + width]) for i in range(len(w) - width + 1)} or ({tuple(w)} if w else set()))
    root = {i: i for i, _ in rows}
    for _ in rows:  # labels spread along the links
        for a, (i, _) in enumerate(rows):
            for b, (j, _) in enumerate(rows[:a]):
                both = len(sets[a] & sets[b])
                if both and 100 * both >= percent * len(sets[a] | sets[b]):
                    root[i] = root[j] = min(root[i], root[j])
    got = jaccard_classes(documents, percent, width).where("doc_id is not null").collect()
    assert sorted((r["doc_id"], r["n_shingles"], r["component_id"]) for r in got) == sorted(
        (i, len(s), root[i]) for (i, _), s in zip(rows, sets))


def test_one_document_of_each_class_stays(documents, nothing):
    kept = without_near_duplicates(documents)
    assert kept.columns == documents.columns
    classes = jaccard_classes(documents).where("doc_id is not null")
    assert kept.where("doc_id is not null").count() == classes.select("component_id").distinct().count()
    assert without_near_duplicates(nothing).count() == 0


def test_languages_are_told_and_noise_is_rejected(spark, nothing):
    rng = random.Random(1)
    words = {"en": "the and of with thing other water".split(), "de": "der und nicht über schön einer wasser".split()}
    rows = [(i, sentence(rng, 30, words[lang]), lang, None, None) for i in range(200) for lang in [("en", "de")[i % 2]]]
    odd = [(1000, None, "en", None, None), (1001, "12 34 !!", "en", None, None), (1002, "", None, None, None)]
    df = spark.createDataFrame(rows + odd, COLUMNS)
    got = {r["doc_id"]: r for r in identify_languages(df, F.col("doc_id") % 4 != 0).collect()}
    assert all(got[i]["lang_pred"] == lang for i, _, lang, *_ in rows)
    assert {got[i]["lang_pred"] for i in (1000, 1001, 1002)} == {"und"}
    assert documents_in_known_languages(df).count() == len(rows)
    assert identify_languages(nothing, F.lit(True)).count() == 0


def test_toxic_words_are_learned_from_positives_and_unlabelled_texts(spark, nothing):
    rng = random.Random(2)
    texts = [sentence(rng, 40) + (" grumblefool snarkwit" if i % 10 == 0 else "") for i in range(600)]
    df = spark.createDataFrame([(i, t, None, None, None) for i, t in enumerate(texts)] + [(999, None, None, None, None)], COLUMNS)
    labels = spark.createDataFrame([(i, int(i % 10 == 0)) for i in range(600)], "doc_id long, toxic int")
    got = {r["doc_id"]: r["score"] for r in score_toxicity(df, labels, F.col("doc_id") % 3 != 1).collect()}
    assert all((got[i] >= 0.7) == (i % 10 == 0) for i in range(600)) and got[999] < 0.7
    assert score_toxicity(nothing, labels.limit(0), F.lit(True)).count() == 0


def test_benchmark_passages_are_found_with_edits(spark, documents, nothing):
    rng = random.Random(4)
    item = sentence(rng, 30)
    edited = item[:50] + "z" + item[51:120] + item[122:]
    rows = [(1, "before " + item + " after"), (2, edited.upper()), (3, sentence(rng, 200)), (4, None), (5, ""), (6, item[: len(item) // 2])]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, "short")], "item_id long, text string")
    found = {r["doc_id"]: r for r in benchmark_passages(df, benchmark).collect()}
    assert set(found) == {1, 2, 6} and found[2]["edits"] == 3
    assert (found[6]["start"], found[6]["end"], found[6]["edits"]) == (0, len(item) // 2, 0)
    assert (found[1]["start"], found[1]["end"], found[1]["edits"]) == (7, 7 + len(item), 0)
    assert {r["doc_id"] for r in documents_without_passages(df, benchmark).collect()} == {3, 4, 5}
    assert documents_without_passages(documents, benchmark.limit(0)).count() == documents.count()
    assert benchmark_passages(nothing, benchmark).count() == 0


def test_parts_of_benchmark_items_and_changed_words_are_found(spark):
    rng = random.Random(8)
    item, short = sentence(rng, 200), "seven small boats left the old harbour before dawn and came home late with hardly any fish"
    rows = [(k, sentence(rng, 20) + " " + item[k : k + 95] + " " + sentence(rng, 20)) for k in range(0, len(item) - 95, 37)]
    rows += [(-1, short.replace("boats", "ships")), (-2, "so " + short.replace("small", "lovely") + " then"), (-3, item[:40])]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, item), (2, short)], "item_id long, text string")
    found = benchmark_passages(df, benchmark).collect()
    assert sorted((r["doc_id"], r["item_id"]) for r in found) == sorted((k, 1 if k >= 0 else 2) for k, _ in rows if k != -3)


def test_items_of_every_length_are_found_with_the_changes_they_may_have(spark):
    rng = random.Random(12)
    letters = lambda n: "".join(rng.choice("abcdefghijklmnopqrstuvwxyz ") for _ in range(n - 2)).join("xq")
    items = {size: letters(size) for size in range(5, 201)}
    rows, want = [], set()
    for size, item in items.items():
        changed = [item]
        word = min(size // 8, 12)  # one changed word, at either end and at random places
        for at in [0, size - word, (size - word) // 2, rng.randrange(size - word + 1)] if word else []:
            changed.append(item[:at] + "#" * word + item[at + word :])
            changed.append(item[:at] + item[at + word :])
        spread = list(item)
        for part in range(size // 20):  # one edited byte in twenty
            spread[rng.randrange(part * 20, part * 20 + 20)] = "#"
        changed.append("".join(spread))
        for text in changed:
            want.add((len(rows), size))
            rows.append((len(rows), letters(40) + text + letters(40)))
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    found = benchmark_passages(df, spark.createDataFrame(list(items.items()), "item_id long, text string"), shortest=5)
    found = {(r["doc_id"], r["item_id"]) for r in found.collect()}
    assert not want - found
    # Below eight bytes items match exactly, and no text holds a longer one by chance.
    assert all(items[item] in rows[doc][1] or item >= 8 for doc, item in found)
    assert not {(doc, item) for doc, item in found - want if item >= 12}


def test_shared_passages_are_found_with_their_place(spark, nothing):
    rng = random.Random(5)
    passage = sentence(rng, 70).split()
    changed = passage[:35] + ["other"] + passage[36:]
    texts = [sentence(rng, 100).split() for _ in range(5)]
    rows = [(0, texts[0] + passage), (1, texts[1][:20] + changed + texts[1]), (2, passage + texts[2]), (3, texts[3]), (4, texts[4] + passage[:30])]
    df = spark.createDataFrame([(i, " ".join(w)) for i, w in rows] + [(5, None), (6, "")], "doc_id long, text string")
    got = {r["doc_id"]: tuple(r)[1:] for r in repeated_passages(df).collect()}
    assert got == {1: (20, 90, 0, 100, 170, 1), 2: (0, 70, 0, 100, 170, 0)}
    assert repeated_passages(nothing).count() == 0


def test_passages_with_changed_words_are_found(spark):
    rng = random.Random(9)
    rows = []
    for i in range(0, 120, 2):
        passage = sentence(rng, 50).split()
        changed = [f"changed{i}" if k in (12, 25, 38) else word for k, word in enumerate(passage)]
        rows += [(i + k, " ".join([sentence(rng, 40), *words, sentence(rng, 40)])) for k, words in enumerate((passage, changed))]
    got = repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r["doc_id"], r["start"], r["end"], r["other_id"], r["edits"]) for r in got} == {(i + 1, 40, 90, i, 3) for i in range(0, 120, 2)}


def test_passages_are_found_where_earlier_documents_hold_their_pieces(spark):
    rng = random.Random(10)
    rows, expected = [], set()
    for i in range(0, 240, 4):
        passage = sentence(rng, 60).split()
        pieces = passage[:30], passage[30:], passage, passage
        rows += [(i + k, " ".join([sentence(rng, 30), *piece, sentence(rng, 30)])) for k, piece in enumerate(pieces)]
        expected.add((i + 3, 30, 90, i + 2, 30, 90, 0))
    assert set(map(tuple, repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect())) == expected


def test_passages_are_found_where_earlier_documents_hold_all_but_one_word(spark):
    rng = random.Random(11)
    rows, expected = [], set()
    for i in range(0, 80, 4):
        passage = sentence(rng, 50).split()
        pieces = passage[:-1], passage[1:], passage, passage
        rows += [(i + k, " ".join([f"a{i + k}", *piece, f"z{i + k}", sentence(rng, 30)])) for k, piece in enumerate(pieces)]
        expected.add((i + 3, 1, 51, i + 2, 1, 51, 0))
    assert set(map(tuple, repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect())) == expected


def test_only_runs_of_several_documents_are_stored(spark, monkeypatch):
    from inkflow.llm import repeated_passages as module

    stored, store = {}, module.materialize
    monkeypatch.setattr(module, "materialize", lambda df, name: stored.setdefault(name, store(df, name)))
    texts = [" ".join(f"word{i}x{k}" for k in range(200)) for i in range(20)]
    assert repeated_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).count() == 0
    assert {name: df.count() for name, df in stored.items() if df.count()} == {}


def test_articles_lose_menus_and_template_text(spark):
    page = ("<html><script>x('<p>')</script><div class='menu'>Home</div><div><p>Tell your friends</p></div><div id=a>"
            "<h1>Title &amp; {0}</h1><p>One<br>line of an article {0}<p>Second <b>bold</b> {0}</div><div class='comments'>Nice</div>")
    rows = [(i, "http://host.example/x", page.format(i)) for i in range(12)] + [(99, None, None)]
    got = {r["page_id"]: r["text"] for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[3] == "Title & 3\n\nOne line of an article 3\n\nSecond bold 3" and got[99] == ""
    assert main_text("<div>" * 3000 + "deep") == "deep"


def articles(spark, pages):
    rows = [(i, "http://host.example/x", page) for i, page in enumerate(pages)]
    return {r["page_id"]: r["text"] for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}


def test_template_text_between_many_paragraphs_is_left_out(spark):
    page = "<article>{}<p>Tell your friends</p>{}</article>"
    texts = [[f"<p>Paragraph {k} of the article {i}" for k in range(90)] for i in range(40)]
    got = articles(spark, [page.format("".join(x[:45]), "".join(x[45:])) for x in texts])
    assert all(got[i] == "\n\n".join(x).replace("<p>", "") for i, x in enumerate(texts))


def test_template_text_is_found_inside_elements_named_per_page(spark):
    page = "<article id='post-{0}' class='entry post-{0} topic-{1}'><p>The article with number {0}</p><p>Tell your friends</p></article>"
    got = articles(spark, [page.format(i, "abcdefghijkl"[i]) for i in range(12)])
    assert all(text == f"The article with number {i}" for i, text in got.items())


def test_three_pages_are_enough_for_text_on_all_of_them(spark):
    page = "<article><p>The article with number {0}</p><p>Tell your friends</p>{1}</article>"
    got = articles(spark, [page.format(i, "<p>Often said</p>" if i else "") for i in range(3)])
    assert got == {i: f"The article with number {i}" + ("\n\nOften said" if i else "") for i in range(3)}


def test_constant_headings_stay_before_text_that_varies(spark):
    page = "<div><p>About number {0}</p><h2>Background</h2><p>Story of {0}</p><h2>Newsletter</h2><p>Sign up today</p></div>"
    got = articles(spark, [page.format(i) for i in range(12)])
    assert got == {i: f"About number {i}\n\nBackground\n\nStory of {i}" for i in range(12)}


def test_template_text_is_found_where_pages_differ_in_their_elements(spark):
    page = "<body>{1}<div><p>Story of {0}</p></div>{2}<div><ul><li>Call us</li></ul><p>Open daily</p></div>"
    extra = ("", "<div><table><tr><td>Extra {0}</td></tr></table></div>", "<section><p>Extra {0}</p></section>")
    got = articles(spark, [page.format(i, extra[i % 3].format(i), extra[i // 3 % 3].format(i)) for i in range(18)])
    assert got == {i: "\n\n".join([f"Extra {i}"] * (i % 3 > 0) + [f"Story of {i}"] + [f"Extra {i}"] * (i // 3 % 3 > 0)) for i in range(18)}


def plain_matching(one, other):
    """The most elements that two trees of (tag, children) share, by trying every choice."""
    if one[0] != other[0]:
        return 0

    def best(a, b):
        if not a or not b:
            return 0
        return max(best(a[1:], b), best(a, b[1:]), plain_matching(a[0], b[0]) + best(a[1:], b[1:]))

    return 1 + best(one[1], other[1])


def test_trees_are_matched_and_merged():
    rng = random.Random(12)

    def tree(depth):
        return rng.choice("ab") if depth else "", [tree(depth + 1) for _ in range(rng.randrange(4))] if depth < 3 else []

    def text(node, depth=0):
        return " ".join([f"{depth}/{node[0]}", *(text(child, depth + 1) for child in node[1])])

    for _ in range(100):
        one, other = tree(0), tree(0)
        shared, pairs = match(read_tree(text(one)), read_tree(text(other)))
        assert shared == len(pairs) == plain_matching(one, other)
        wrapper = read_tree(text(one))
        merge(wrapper, read_tree(text(other)))
        merged = write_tree(wrapper)
        # The wrapper has all elements of both, and no more than it needs.
        assert len(merged.split(" ")) == len(text(one).split(" ")) + len(text(other).split(" ")) - shared
        assert all(match(read_tree(merged), read_tree(text(x)))[0] == len(text(x).split(" ")) for x in (one, other))


def test_pages_of_many_layouts_and_odd_pages(spark):
    tags = "section div ul table blockquote".split()
    rng = random.Random(13)
    pages = ["".join(f"<{t}><p>Part {i} {k}</p></{t}>" for k, t in enumerate(rng.choices(tags, k=5))) + "<footnote><p>All rights</p></footnote>" for i in range(150)]
    rows = [(i, "http://many.example/", page, "x") for i, page in enumerate(pages)]
    rows += [(None, None, "<p>No address</p>", None), (7, "http://many.example/", pages[7], "x"), (200, None, "", None), (201, "odd", None, None)]
    df = spark.createDataFrame(rows, "page_id long, url string, html string, layout string")
    got = [(r["page_id"], r["text"]) for r in extract_main_text(df).collect()]
    expected = [(i, "\n\n".join(f"Part {i} {k}" for k in range(5))) for i in [*range(150), 7]]
    assert sorted(got, key=str) == sorted([*expected, (None, "No address"), (200, ""), (201, "")], key=str)
    assert extract_main_text(df.limit(0)).count() == 0


@pytest.mark.parametrize("page", [
    "<body class='no-sidebar'><article><p>Kept</article>",
    "<body class=search><div class='with-header overflow-hidden'><p>Kept</div>",
    "<div class='share'><article aria-hidden=false><p>Kept</article></div><div class=share>Send</div>",
    "<form id=page><main><p>Kept</main></form><form>Your name</form>",
    "<main><article><p>Kept</article><ol class=comments><li><article>Nice</article></ol></main>",
    "<div>Kept</div><div hidden>Gone</div><div class='box ad'>Gone</div><div style='display: none'>Gone</div>",
])
def test_articles_stay_whatever_holds_them(page):
    assert main_text(page) == "Kept"


def test_shards_keep_equal_texts_together(documents, nothing):
    rows = shard_documents(documents, shards=4).collect()
    assert len(rows) == documents.count()
    for shard in {r["shard"] for r in rows}:
        assert sorted(r["slot"] for r in rows if r["shard"] == shard) == list(range(sum(r["shard"] == shard for r in rows)))
    assert len({(r["text_crc32"], r["shard"]) for r in rows}) == len({r["text_crc32"] for r in rows})
    assert shard_documents(nothing).count() == 0
    rng = np.random.default_rng(1)
    for _ in range(50):
        sizes = rng.integers(0, 20, 9)
        largest = lambda cuts: max(x.sum() for x in np.split(sizes, cuts))
        best = min(largest([a, b]) for a in range(10) for b in range(a, 10))
        assert largest(minimax_cuts(sizes, 3)) == best


def test_mix_meets_targets_and_repeats(spark, nothing):
    rng = random.Random(6)
    df = spark.createDataFrame([(i, sentence(rng, rng.randint(1, 60)), None, "abc"[i % 3] if i % 7 else None, "x") for i in range(900)], COLUMNS)
    rows = mix_sources(df).collect()
    taken, targets = {}, {}
    for r in rows:
        source = r["target"], r["source_size"]
        targets[source] = r["source_size"]
        taken[source] = taken.get(source, 0) + r["size"] * r["copies"]
        assert 0 <= r["copies"] <= 3
    assert len(targets) == 4 and abs(sum(t for t, _ in targets) - sum(targets.values())) < 1e-3
    assert all(abs(taken[source] / source[0] - 1) < 0.05 for source in targets)
    assert sorted(map(tuple, rows)) == sorted(map(tuple, mix_sources(df).collect()))
    assert mixed_documents(df).count() == sum(r["copies"] for r in rows) and mixed_documents(nothing).count() == 0


def test_sources_with_large_documents_stay_near_their_targets(spark):
    """Sources of few documents, some with a third of all words, empty texts and nulls, and one that reaches its cap."""
    rng = random.Random(16)
    rows = []
    for source, sizes in (("a", [40]), ("b", [900, 800, 300, *range(1, 60)]), ("c", [2000, *range(1, 90)]), (None, [500, 400, *range(5, 70)])):
        rows += [(len(rows) + k, sentence(rng, size), None, source, "x") for k, size in enumerate(sizes)]
    rows += [(900, None, None, "b", None), (901, "", None, None, None), rows[-1]]
    taken, targets = {}, {}
    for r in mix_sources(spark.createDataFrame(rows, COLUMNS)).collect():
        targets[r["source_size"]] = r["target"]
        taken[r["source_size"]] = taken.get(r["source_size"], 0) + r["size"] * r["copies"]
        assert 0 <= r["copies"] <= 3
    assert targets[40] == taken[40] == 120
    assert all(abs(taken[s] / target - 1) < 0.05 for s, target in targets.items())


def test_added_columns_do_not_clash_with_those_of_the_documents(spark, documents):
    """The stages that return documents keep their columns, whatever these are called."""
    named = documents.withColumns({c: F.lit(7) for c in ("count", "has_letter", "mixed_id", "mixed_copies", "kept_id", "marked_cell")})
    benchmark = spark.createDataFrame([(1, "some text that no document holds at all")], "item_id long, text string")
    for kept in (documents_in_known_languages(named), without_near_duplicates(named),
                 documents_without_passages(named, benchmark), mixed_documents(named)):
        assert kept.columns == named.columns
        assert {(r["count"], r["kept_id"], r["mixed_copies"], r["marked_cell"]) for r in kept.collect()} == {(7, 7, 7, 7)}


def test_compressed_ids_decode_to_the_same():
    rng = np.random.default_rng(2)
    for ids in (rng.zipf(1.5, 20_000) % 900, np.zeros(5000, int), np.arange(10), np.array([3]), np.empty(0, int)):
        ids = ids.astype("<u4")
        rules, lengths, symbols = compress(ids, 1000)
        assert (expand(symbols, rules, 1000) == ids).all()
        block = {"rules": rules.tobytes(), "lengths": lengths.tobytes(), "ids": symbols.tobytes(), "first_symbol": 1000}
        for first, last in ((0, len(ids)), (len(ids) // 3, len(ids) // 2), (0, 0)):
            assert (decode(block, first, last) == ids[first:last]).all()


def test_words_have_the_ids_of_a_full_call():
    """Made-up strings of letters with and without accents, joined and split letters, digits, marks and white space."""
    from inkflow.llm.queries import vocabulary_text
    from inkflow.llm.token_files import WordIds

    rng, known = random.Random(17), WordIds(vocabulary_text())
    letters = "abcXYZ \u00e9\u00f1\u00dc\u00df\u0130\u01c5\ufb01\u65e5\u672c'\u2019.,;:!?%#*()<|>_-012\u0663\u00bd\u0301\u0307\u200b \t\r\n\u03a3\u03c3\u03c2\u0133\u212a"
    texts = ["".join(rng.choice(letters) for _ in range(rng.randrange(14))) for _ in range(30_000)] + ["\u0130%", "don't", "DON'T."]
    expected = known.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    assert [np.frombuffer(ids, "<u4").tolist() for ids in known.encode(texts)] == [x.ids for x in expected]


def test_words_are_remembered_once_for_all_their_forms():
    from inkflow.llm.queries import vocabulary_text
    from inkflow.llm.token_files import WordIds

    known = WordIds(vocabulary_text())
    assert len(set(known.encode(["river", "River", "RIVER"]))) == 1
    known.encode(["River, river. RIVER!", "", "river"])
    assert set(known) == {"river", "", ",", ".", "!"}


def test_token_files_hold_what_the_tokenizer_gives(spark, documents, nothing, scratch):
    from tokenizers import Tokenizer

    from inkflow.llm.queries import vocabulary_text
    from inkflow.llm.token_files import read_token_files, write_token_files

    vocabulary = vocabulary_text()
    tokenizer, start = Tokenizer.from_str(vocabulary), 0
    special = [(500, "one <|endoftext|> two<|startoftext|>three\n<|endoftext|>"), (501, "after it")]
    documents = documents.select("doc_id", "text").union(spark.createDataFrame(special, "doc_id long, text string"))
    assert tokenizer.encode(special[0][1], add_special_tokens=False).ids.count(49407) == 2
    write_token_files(documents, scratch + "/files", vocabulary, 2)
    got = sorted(map(tuple, read_token_files(spark, scratch + "/files").collect()), key=lambda r: r[1])
    rows = sorted(((r["doc_id"] if r["doc_id"] is not None else -1, r["text"] or "") for r in documents.collect()))
    for (doc_id, text), row in zip(rows, got, strict=True):
        ids = np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 2], dtype="<u4")
        assert row == (None if doc_id < 0 else doc_id, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    write_token_files(nothing, scratch + "/none", vocabulary, 2)
    assert read_token_files(spark, scratch + "/none").count() == 0


def test_fingerprints_follow_the_next_document(documents, nothing):
    rows = sorted(((r["doc_id"], r["text"] or "") for r in documents.where("doc_id is not null").collect()), key=lambda r: (-r[0], r[1]))
    got = {(r["doc_id"], r["edited_sha256"]): r for r in edited_fingerprints(documents.where("doc_id is not null")).collect()}
    for k, (doc_id, text) in enumerate(rows):
        half = len(text) // 2
        edited = text[: len(text) - half] + rows[(k + 1) % len(rows)][1][:half]
        row = got[doc_id, hashlib.sha256(edited.encode()).hexdigest()]
        assert row["n_chars"] == len(text) and (len(text) < 400 or row["near_edited"] > 0.3)
    assert edited_fingerprints(nothing).count() == 0
    assert likeness("1:abc:d", "1:abc:d") == 1 and likeness("1:abcd:d", "8:abcd:d") == 0
    assert [edit_distance(*p) for p in (("kitten", "sitting"), ("", "abc"), ("flaw", "lawn"))] == [3, 3, 2]
