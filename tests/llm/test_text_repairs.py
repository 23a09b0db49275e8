"""Toxicity, spelling variants and conversation repair.  All texts below are made up for the tests."""

import itertools
import random
from collections import Counter

import pytest

from wordlake.llm.conversations import repair_conversations
from wordlake.llm.spelling import spelling_variants
from wordlake.llm.toxicity import Lexicon, folded_words, toxicity_scores

DOCS = "doc_id long, text string, score string"


def noise(rng, n):
    return " ".join("".join(rng.choices("abcdefghij", k=5)) for _ in range(n))


# --- toxicity


def test_folding_sees_through_disguises():
    # Digits, full-width letters, Cyrillic letters and an invisible space in place of plain Latin ones.
    disguised = ["1D10T", "\uff49\uff44\uff49\uff4f\uff54", "\u0456d\u0456\u043et", "idi\u200bot"]
    assert [folded_words(word) for word in disguised] == [["idiot"]] * 4
    lexicon = Lexicon({"idiot": 4.0, "trash": 2.0}, ("trash can",))
    assert [lexicon.density(word) for word in disguised] == [20.0] * 4
    assert lexicon.density("idiots trash") == 30.0 and lexicon.density("the trash can is full") == 0.0
    assert lexicon.density("preidiot") == lexicon.density("") == lexicon.density(None) == 0.0
    assert lexicon.density("idiot " * 50) == 400.0


def test_lexicon_is_learned_from_labels_and_not_from_copies(spark):
    rng = random.Random(3)
    rows, labels = [], []
    copied = noise(rng, 80)
    for k in range(600):
        toxic = k % 5 == 0
        text = copied if k % 25 == 0 else noise(rng, 60)
        rows.append((k, text + (f" zzgrob{rng.choice('xyz')}" if toxic else ""), "clash"))
        labels.append((k, int(toxic)))
    rows += [(1000, copied, None), (None, "zzgrobx", None), (1001, None, None), (1001, "", None)]
    scored = toxicity_scores(spark.createDataFrame(rows, DOCS), spark.createDataFrame(labels, "doc_id long, toxic int")).collect()
    assert len(scored) == len(rows)
    truth = dict(labels) | {1000: 0, None: 1, 1001: 0}
    assert all(r["predicted"] == truth[r["doc_id"]] for r in scored)
    assert all(0 <= r["score"] <= 1 for r in scored) and any(r["held_out"] for r in scored)


def test_toxicity_without_labels_and_without_rows(spark):
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    docs = spark.createDataFrame([(1, "you pathetic idiot", ""), (2, "a fine day", "")], DOCS)
    assert {r["doc_id"]: r["predicted"] for r in toxicity_scores(docs, labels).collect()} == {1: 1, 2: 0}
    assert toxicity_scores(docs.filter("false"), labels).count() == 0


# --- spelling variants


def near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:k] + long[k + 1 :] == short for k in range(len(long)))


def test_variants_equal_a_comparison_of_all_words(spark):
    rng = random.Random(5)
    counts = Counter("".join(rng.choices("aabé", k=rng.randint(4, 7))) for _ in range(3000))
    texts = [" ".join(w.upper().replace("É", "é") for w in counts.elements()), None, "", "123 --"]
    found = {r["word"]: r for r in spelling_variants(spark.createDataFrame([(t,) for t in texts], "text string")).collect()}
    words = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    forms = {}
    for w, n in words.items():
        others = [v for v in words if near(v, w)]
        best = min(others, key=lambda v: (-words[v], v), default=None)
        forms[w] = best if best and words[best] >= 2 * n else None
        assert (found[w]["n"], found[w]["n_near"], found[w]["form"]) == (n, len(others), forms[w])
        assert found[w]["form_n"] == words.get(forms[w])
    assert found.keys() == words.keys() and sum(f is not None for f in forms.values()) > 20
    for w in words:
        root = w
        while forms[root]:
            root = forms[root]
        assert found[w]["root"] == root


def test_variants_of_nothing(spark):
    assert spelling_variants(spark.createDataFrame([("one two",)], "text string")).count() == 0


# --- conversations

TURNS = "conv_id long, turn long, role string, text string, audit string"


def cheapest(rows):
    """Least cost and audit over all edits of a few rows, with up to two insertions in front of each and at the end."""
    seen, kinds = set(), []
    for _, role, text in rows:
        ink = text.strip(" \t\n\r\x0b\x0c")
        kinds.append("D" if not ink or (role, text) in seen else "T" if ink[-1] not in ".!?" else "")
        seen.add((role, text))
    best = (10**9, "")
    for edits in itertools.product("DKR", repeat=len(rows)):
        for inserted in itertools.product(range(3), repeat=len(rows) + 1):
            roles, cost, audit = [], 0, ""
            for k, count in enumerate(inserted):
                roles += ["?"] * count
                cost, audit = cost + 5 * count, audit + "I" * count
                if k == len(rows):
                    break
                edit = edits[k]
                if edit != "D":
                    roles.append(rows[k][1][:1] if edit == "K" else "?")
                    cost += (edit == "R") + 5 * (kinds[k] == "T") + 10**9 * (kinds[k] == "D")
                audit, cost = audit + edit, cost + 2 * (edit == "D")
            body = roles[1:] if roles[:1] == ["s"] else roles
            sound = len(body) % 2 == 0 and (body or not roles) and all(r in ("?", "ua"[k % 2]) for k, r in enumerate(body))
            if sound:
                best = min(best, (cost, audit))
    return best


@pytest.mark.parametrize("partitions", ["2", "40"])
def test_repairs_are_the_cheapest_and_first_by_letter(spark, partitions):
    rng = random.Random(11)
    convs = {c: [(t, rng.choice(["user", "user", "assistant", "system", "tool"]), rng.choice(["Yes.", "No", "", "Why?", "So!"])) for t in range(rng.randint(1, 4))] for c in range(40)}
    table = spark.createDataFrame([(c, *row, "clash") for c, rows in convs.items() for row in rows], TURNS)
    settings = {"spark.sql.shuffle.partitions": partitions, "spark.sql.adaptive.coalescePartitions.enabled": str(partitions == "2").lower()}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        found = {r["conv_id"]: r for r in repair_conversations(table).collect()}
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    for c, rows in convs.items():
        assert (found[c]["cost"], found[c]["audit"]) == cheapest(rows), rows
        roles = "".join(t["role"][0] for t in found[c]["repaired"]).removeprefix("s")
        assert roles == "ua" * (len(roles) // 2)


def test_one_long_conversation_over_many_partitions(spark):
    rows = [(7, t, ["user", "assistant"][t % 2], f"Turn {t}.", None) for t in range(4000) if t % 1000 != 500]
    found = repair_conversations(spark.createDataFrame(rows, TURNS).repartition(9)).collect()
    assert len(found) == 1 and found[0]["gaps"] == 4
    assert found[0]["audit"].count("K") + found[0]["audit"].count("R") + found[0]["audit"].count("D") == len(rows)
    # A lost user turn leaves two of the assistant's side by side; dropping one of them is cheapest.
    assert found[0]["cost"] == 8 and found[0]["illegal"] == 4
    assert [t["role"] for t in found[0]["repaired"]] == ["user", "assistant"] * (len(found[0]["repaired"]) // 2)


def test_conversations_with_nulls_and_without_rows(spark):
    rows = [(1, None, None, None, None), (1, None, "user", "Hi.", None), (1, 3, "user", "Hi.", None), (1, 3, "assistant", "Yes.", None)]
    table = spark.createDataFrame(rows, TURNS)
    found = repair_conversations(table).first()
    assert (found["audit"], found["blank"], found["duplicate"], found["gaps"], found["cost"]) == ("DKKD", 1, 1, 0, 4)
    assert repair_conversations(table.filter("false")).count() == 0
