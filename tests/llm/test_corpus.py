"""Corpus operators on small made-up rows.  All credentials and personal data below are invented."""

import hashlib
import os
import random

import pytest
from tokenizers import Tokenizer

from wordlake.llm import near_duplicates as near_duplicates_module
from wordlake.llm import tokens
from wordlake.llm.contamination import contamination, without_benchmark_passages
from wordlake.llm.line_duplicates import duplicate_lines, without_duplicate_lines
from wordlake.llm.main_text import main_text, main_texts, source_side
from wordlake.llm.near_duplicates import near_duplicates, without_near_duplicates
from wordlake.llm.privacy import find_personal_data, sanitised
from wordlake.llm.quality_model import quality_scores, without_low_quality
from wordlake.llm.quality_rules import quality_rules
from wordlake.llm.secrets import RULES, find_secrets, trigram_query
from wordlake.llm.shards import shards

DOCS = "doc_id long, text string, n_words string"
VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def words(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=5)) for _ in range(n))


def docs(spark, *texts):
    return spark.createDataFrame([(k, t, "clash") for k, t in enumerate(texts)], DOCS)


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


ODD = (None, "", " \n ", "short", words(0, 3000), words(0, 3000))


@pytest.mark.parametrize("operator", [
    near_duplicates, without_duplicate_lines, find_secrets, find_personal_data, quality_rules, shards, sanitised,
    lambda d: contamination(d, d.selectExpr("doc_id as item_id", "text")),
    lambda d: tokens.token_digests(d, VOCABULARY),
    lambda d: quality_scores(d, d.selectExpr("doc_id", "1 as quality")),
])
def test_odd_and_empty_tables(spark, operator):
    table = docs(spark, *ODD).union(spark.createDataFrame([(None, "no id", None), (1, "", "x"), (1, "", "x")], DOCS))
    assert operator(table).count() >= 8
    assert operator(docs(spark, "x").filter("false")).count() == 0


def test_near_duplicates_link_edited_copies(spark):
    base = words(1, 200)
    table = docs(spark, words(2, 200), base, base.replace(base.split()[50], "edited"), base.upper(), None, "")
    found = by_id(near_duplicates(table))
    assert [found[k]["component_id"] for k in range(6)] == [0, 1, 1, 1, 4, 5]
    assert sorted(r["doc_id"] for r in without_near_duplicates(table).collect()) == [0, 1, 4, 5]


def test_one_row_stays_of_near_duplicates_with_missing_or_repeated_ids(spark):
    a, b, c, d, e = (words(k, 60) for k in range(20, 25))
    rows = [(1, a), (None, a), (None, b), (2, c), (3, c), (3, d), (None, e), (None, e), (None, e + " more"), (4, b + " x"), (5, d), (5, d), (6, None), (6, None)]
    table = spark.createDataFrame([(k, t, str(n)) for n, (k, t) in enumerate(rows)], DOCS)
    left = [(r["doc_id"], r["text"]) for r in without_near_duplicates(table).collect()]
    assert len(left) == 7
    assert {(1, a), (2, c), (3, d), (4, b + " x"), (6, None)} < set(left)
    assert sum(k is None and t.startswith(e) for k, t in left) == 1
    assert near_duplicates(table).filter("kept").count() == 7
    same = spark.createDataFrame([(7, a, "x"), (7, a, "y"), (7, a + " more", "z")], DOCS)
    assert without_near_duplicates(same).count() == 1


def test_unlike_variants_of_a_text_are_not_compared_on_whole_sets(spark, monkeypatch):
    rng, base, confirmed = random.Random(5), words(30, 100).split(), []
    texts = []
    for k in range(60):  # any two share about 70 of 100 words
        changed = set(rng.sample(range(100), 9))
        texts.append(" ".join(f"{w}{k}" if n in changed else w for n, w in enumerate(base)))
    texts.append(texts[7] + " more")
    linked = near_duplicates_module.linked
    monkeypatch.setattr(near_duplicates_module, "linked", lambda pairs, *a: confirmed.append(pairs.count()) or linked(pairs, *a))
    found = by_id(near_duplicates(docs(spark, *texts), shingle=1))
    assert [found[k]["component_id"] for k in range(61)] == [*range(60), 7]
    assert sum(confirmed) < 61


def test_components_are_found_without_needless_steps(spark, monkeypatch):
    steps, stored = [], near_duplicates_module.stored
    monkeypatch.setattr(near_duplicates_module, "stored", lambda df: steps.append(df) or stored(df))
    components = lambda edges: {tuple(r) for r in near_duplicates_module.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert components([(1, 5), (6, 1), (7, 2)]) == {(1, 1), (5, 1), (6, 1), (2, 2), (7, 2)}
    assert len(steps) == 1  # these edges lead to the smallest nodes already
    assert components([(k, k + 1) for k in range(12)] + [(20, 30), (40, 30)]) == {(k, 0) for k in range(13)} | {(20, 20), (30, 20), (40, 20)}


def test_lines_match_brute_force(spark):
    rng = random.Random(3)
    lines = [" ".join(rng.choices("abcdefghijkl", k=rng.randint(1, 12))) for _ in range(300)]
    texts = ["\n".join(lines[k : k + 10]) for k in range(0, 300, 10)]
    sets = [set(line.split()) for line in lines]
    expected = {
        (k // 10, k % 10) for k, a in enumerate(sets)
        if any(100 * len(a & b) >= 80 * len(a | b) for b in sets[:k])}
    assert {(r["doc_id"], r["line_no"]) for r in duplicate_lines(docs(spark, *texts)).collect()} == expected
    left = by_id(without_duplicate_lines(docs(spark, "one two three four five\nkeep", "five four three two one", "keep")))
    assert {k: r["text"] for k, r in left.items()} == {0: "one two three four five\nkeep"}


def test_short_and_unspaced_lines_are_matched(spark):
    chinese = "今天天气很好我们一起去公园散步然后回家吃晚饭"
    texts = ("All rights reserved.\nfirst", f"second\nall rights reserved.\n{chinese}", f"third\n{chinese}吧", "rights reserved.\n***")
    left = by_id(without_duplicate_lines(docs(spark, *texts)))
    assert [left[k]["text"] for k in range(4)] == ["All rights reserved.\nfirst", f"second\n{chinese}", "third", "rights reserved.\n***"]


def test_few_texts_are_moved_to_find_repeated_lines(spark):
    data = [words(k, 40) for k in range(20)] + [words(3, 40) + " more"]
    plan = without_duplicate_lines(docs(spark, *data))._jdf.queryExecution().executedPlan().toString()
    assert "LeftAnti, BuildRight" in plan  # texts without repeated lines stay where they are


def test_remembered_words_share_their_ids():
    with open(VOCABULARY, encoding="utf-8") as file:
        bpe = tokens.ByteBpe(file.read())
    text = " ".join(f"{w} {w}s" for w in ("Zebedee", "Montgomery", "Xylophone"))
    assert [i for part in bpe.encode(text) for i in part] == bpe.tokenizer.encode(text, add_special_tokens=False).ids
    objects = {}
    for i in (i for ids in bpe.memo.values() for i in ids):
        assert objects.setdefault(i, i) is i  # one object for each id keeps a large memory of words small


def test_shards_fit_the_limit(spark):
    table = docs(spark, *[words(k, 20) for k in range(200)], words(0, 1000))
    rows = shards(table, limit=1000).collect()
    sizes = {}
    for r in rows:
        sizes.setdefault(r["shard"], []).append(r["n_bytes"])
    assert len(rows) == 201
    assert all(sum(s) <= 1000 or len(s) == 1 for s in sizes.values())
    assert not any(a != b and b.startswith(a) for a in sizes for b in sizes)


def test_secrets_and_their_trigrams(spark):
    text = "é password = 'hunter2hunter2' token:short AKIA" + "A1" * 8 + " " + "0f" * 16
    row = by_id(find_secrets(docs(spark, text)))[0]
    assert [(s["kind"], text[s["start"] : s["end"]]) for s in row["spans"]] == [
        ("assign", "password = 'hunter2hunter2"), ("access", "AKIA" + "A1" * 8), ("hex", "0f" * 16)]
    assert trigram_query(RULES["access"]) == [[["aki", "kia"]]]
    assert trigram_query(RULES["hex"]) == []


def test_personal_data_and_disclosing_terms(spark):
    mail = "jo@example.org"
    found = by_id(find_personal_data(docs(
        spark, *[f"{words(k, 9)} Zebedee {mail}" for k in range(4)], "ip 10.0.0.256 and 10.0.0.25, card 4111 1111 1111 1111")))
    assert {"email", "term"} == {s["kind"] for s in found[0]["spans"]}
    assert {s["value"] for k in range(4) for s in found[k]["spans"]} == {mail, "Zebedee"}
    assert [s["kind"] for s in found[4]["spans"]] == ["ip", "card"]
    assert by_id(sanitised(docs(spark, f"a {mail} b")))[0]["text"] == "a [email] b"


def test_a_rare_name_is_marked_wherever_it_stands(spark):
    plain = [" ".join(random.Random(k).choices(words(0, 30).split(), k=60)) for k in range(40)]
    texts = [f"Lee {plain[0]} lee@example.org", f"{plain[1]} asked LEE, not Leeds", *plain[2:]]  # an invented person
    found = by_id(find_personal_data(docs(spark, *texts)))
    assert [s["value"] for s in found[0]["spans"]] == ["Lee", "lee@example.org"]
    assert [(s["kind"], texts[1][s["start"] : s["end"]]) for s in found[1]["spans"]] == [("term", "LEE")]
    assert not any(found[k]["spans"] for k in range(2, 40))


def test_quality_model_on_held_out_rows(spark):
    texts = [words(k, 40) if k % 2 else words(k, 40).replace(" ", "*** ") for k in range(400)]
    table = docs(spark, *texts)
    scored = quality_scores(table, table.selectExpr("doc_id", "doc_id % 2 as quality")).filter("held_out").collect()
    assert sum(r["predicted"] == r["doc_id"] % 2 for r in scored) >= 0.95 * len(scored) > 0
    assert without_low_quality(table, table.selectExpr("doc_id", "doc_id % 2 as quality")).columns == table.columns


def test_cut_follows_neighbours_and_page_text():
    assert source_side([2.0, -0.1, 2.0, -3.0], [(0, 1, 0.5), (1, 2, 0.5), (2, 3, 0.5)]) == [True, True, True, False]
    page = ("<nav><a href=x>Menu</a></nav><article><h1>Caf&eacute;</h1><p>One <b>two</b>\n three<p>End."
            "<div class=comments><p>A reader says so</div></article><script>var t='</p>'</script><footer>Foot</footer>")
    assert main_text(page) == "Café One two three End."
    assert main_text(None) == ""


@pytest.mark.parametrize("page", [
    "{nav}<div class='content has-sidebar'><article>{body}</article><div class=sidebar>{other}</div></div>{foot}",
    "<form>{nav}<div>{body}</div>{foot}</form>",
    "{nav}<div class=widget><form><div id=social-main><main>{body}</main></div></form></div>{foot}",
    "{nav}<div class=has-sidebar><div>{body}</div><div class=sidebar>{other}</div></div>{foot}",
    "<article>{body}</article><div class=comments><article class=comment>{other}</article></div>{foot}",
    "<article>{body}<div class=comments>{other}</div></article><aside><article>{other}</article></aside>",
])
def test_wrappers_around_an_article_keep_it(page):
    paragraphs, other = ["A title", *[words(k, 45) for k in range(5)], "Short end."], f"<p>{words(9, 40)}</p>"
    body = "<h1>A title</h1>" + "".join(f"<p>{p}</p>" for p in paragraphs[1:])
    html = page.format(nav="<nav><a href=x>Menu</a></nav>", foot=f"<footer>{other}</footer>", body=body, other=other)
    assert main_text(html) == " ".join(paragraphs)


def test_page_table(spark):
    pages = spark.createDataFrame([(1, None, None), (2, "u", "<article>Hi")], "page_id long, url string, html string")
    assert {r["page_id"]: (r["text"], r["n_chars"]) for r in main_texts(pages).collect()} == {1: ("", 0), 2: ("Hi", 2)}


def test_tokens_equal_the_library_at_any_window(spark):
    definition = tokens.read_definition(VOCABULARY)
    library, streamed = Tokenizer.from_str(definition), tokens.ByteBpe(definition, window=200)
    for text in ("a" * 3000, "漢字" * 900, words(1, 500) + "<|endoftext|>" + "x" * 900, "!?" * 900 + "é" * 700, ""):
        ids = [i for part in streamed.encode(text) for i in part]
        assert ids == library.encode(text, add_special_tokens=False).ids
        assert "".join(streamed.decode([i] for i in ids)) == text
    table = docs(spark, "Ünï", None)
    back = by_id(tokens.decoded(tokens.encoded(table, VOCABULARY), VOCABULARY))
    assert [back[k]["text"] for k in (0, 1)] == ["Ünï", ""]


def test_words_remembered_apart_equal_whole_texts():
    definition, chance = tokens.read_definition(VOCABULARY), random.Random(5)
    library, streamed = Tokenizer.from_str(definition), tokens.ByteBpe(definition)
    parts = [" ", "  ", "\n", "\r\n", "\t", ".", ",", "!?", "'s", "don't", "The", "Straße", "ſ", "\u0301", "3", "²", "٣", "_", "日本", "😀", "<|endoftext|>"]
    for _ in range(3000):
        text = "".join(chance.choices(parts, k=chance.randint(1, 14)))
        assert [i for part in streamed.encode(text) for i in part] == library.encode(text, add_special_tokens=False).ids


def test_contamination_counts_and_cuts(spark):
    item, short = words(5, 14), "tiny phrase"
    benchmark = spark.createDataFrame([("b", item), ("a", short), ("c", None)], "item_id string, text string")
    table = docs(spark, f"before, {item.upper()} after", "a Tiny, phrase here", words(6, 50), " ".join(item.split()[:9]))
    found = by_id(contamination(table, benchmark))
    assert [(found[k]["n_words"], found[k]["n_hit"], found[k]["n_items"]) for k in range(4)] == [(16, 14, 1), (4, 2, 1), (50, 0, 0), (9, 0, 0)]
    assert found[0]["items_sha256"] == hashlib.sha256(b"b").hexdigest()
    assert by_id(without_benchmark_passages(table, benchmark))[0]["text"] == "before,  after"


def test_quality_rules_count_repeats(spark):
    found = by_id(quality_rules(docs(spark, "the one two three four five six the one two three four five six", "the " + words(1, 30), "few words")))
    assert (found[0]["n_repeat_words"], found[0]["base_failed"]) == (14, True)
    assert [found[k]["kept"] for k in range(3)] == [False, True, False]
