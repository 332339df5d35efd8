"""Host quality rules, URL rules, credentials, languages and toxicity. Texts, hosts and credentials are made up."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from tradesentry.llm import credentials, host_quality, language, tables, toxicity, url_filter


def measured(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(zip(words, words[1:], words[2:], strict=False))
    covered = {j for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for j in (i, i + 1, i + 2)}
    lines = [x for x in text.split("\n") if x.strip(" \t\n\v\f\r")]
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered)


def test_measures_match_brute_force(make_docs, prose):
    texts = [None, "", " \n ", "a a a a a", "x y z x y z w", "# é\u00a0ü\n# é\u00a0ü\n\n", "*" * 9, *prose(3, 200)]
    texts += [prose(30)[0] + "\n" + prose(30)[0], "l\r\nl\r\n l\r\n"]
    found = host_quality.judge(make_docs(texts)).select("doc_id", *host_quality.MEASURES).collect()
    assert {r[0]: tuple(r[1:]) for r in found} == {i: measured(t) for i, t in enumerate(texts)}


def test_bad_host_takes_its_documents_along_but_small_hosts_are_given_time(make_docs, prose):
    good, short = prose(80)[0], "too short"
    texts = [short] * 95 + [good] * 5 + [good] * 300 + [short, good, good]
    sources = ["bad"] * 100 + ["b", "c", "d"] * 100 + ["new", "new", None]
    docs = make_docs(texts, sources)
    kept = {r["doc_id"] for r in host_quality.judge(docs).filter("kept").collect()}
    assert kept == {*range(100, 400), 401, 402}
    left = host_quality.keep_good(docs)
    assert left.columns == docs.columns and {r["doc_id"] for r in left.collect()} == kept
    assert host_quality.judge(docs.limit(0)).count() == 0


RULES = [("org/", "allow"), ("example.org/es/", "block"), ("com/fr/", "allow"), ("com/", "block"), ("com/", "allow")]


@pytest.mark.parametrize(
    "url,rule,verdict",
    [
        ("https://WWW.Example.org/es/1?x", "example.org/es/", "block"),
        ("https://notexample.org/es/1", "org/", "allow"),
        ("http://example.org", None, "allow"),
        ("http://a.com/fr/x#y", "com/fr/", "allow"),
        ("http://a.com/de", "com/", "block"),
        ("no scheme.org/", None, "allow"),
        ("x://?a://b.org/", None, "allow"),
        (None, None, "allow"),
    ],
)
def test_url_rules(spark, url, rule, verdict):
    pages = spark.createDataFrame([(1, url, "z"), (1, url, "z")], "page_id int, url string, rule string")
    rules = spark.createDataFrame(RULES, "rule string, verdict string")
    assert [tuple(r)[3:] for r in url_filter.judge(pages, rules).collect()] == [(rule, verdict)] * 2
    assert url_filter.judge(pages, rules.limit(0)).filter("rule is null").count() == 2


@pytest.mark.parametrize("broadcast_rows", [200_000, 0])
def test_url_rules_match_brute_force(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(tables, "BROADCAST_ROWS", broadcast_rows)
    draw = random.Random(8)

    def some(parts, join, most):
        return join.join(draw.choice(parts) for _ in range(draw.randint(1, most)))

    # Made-up hosts and paths of few parts, so that many rules fit a URL.
    rules = {f"{some(['a', 'b', 'ab'], '.', 3)}/{some(['x', 'y/', 'é'], '', 3)}": draw.choice(["allow", "block"]) for _ in range(60)}
    pages = [(some(["a", "b", "ab", "A"], ".", 4), "/" + some(["x", "y/", "é"], "", 5)) for _ in range(300)]

    def best(host, path):
        fitting = [
            rule for rule in rules
            if f".{host.lower()}".endswith("." + rule.split("/")[0]) and path.startswith(rule[rule.index("/"):])
        ]
        return max(fitting, key=lambda rule: (len(rule), rule), default=None)

    rows = [(i, f"http://{host}{path}?q=/x") for i, (host, path) in enumerate(pages)]
    found = url_filter.judge(
        spark.createDataFrame(rows, "page_id int, url string"), spark.createDataFrame(list(rules.items()), "rule string, verdict string")
    )
    want = {i: best(*page) for i, page in enumerate(pages)}
    assert {r["page_id"]: (r["rule"], r["verdict"]) for r in found.collect()} == {
        i: (rule, rules.get(rule, "allow")) for i, rule in want.items()
    }
    assert sum(rule is not None for rule in want.values()) > 100


def made_up(kind, draw):
    """A made-up credential that no service ever gave out."""
    if kind == "access":
        return "AKIA" + "".join(draw.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", k=16))
    return "".join(draw.choices("0123456789abcdef", k=40))


def test_credentials_by_pattern_and_by_likeness(make_docs):
    draw = random.Random(4)
    texts = [f"é one {made_up('hex', draw)} two" for _ in range(200)] + [f"key {made_up('access', draw)}" for _ in range(200)]
    # Too short for the hex pattern, but formed like what it finds.
    texts += ["é token = 'abcdefgh' and " + made_up("hex", draw)[:31] + "!", "password: short", None, "", "reallylongordinaryword1 x"]
    docs = make_docs(texts)
    found = {r[0]: [tuple(s) for s in r[1]] for r in credentials.find(docs, credentials.fit(docs)).collect()}
    assert len(found) == len(texts)
    assert found[0] == [("hex", 6, 46)] and found[200] == [("access", 4, 24)]
    assert found[400][0] == ("assign", 2, 19) and [s[0] for s in found[400][1:]] in (["format"], [])
    assert [found[i] for i in range(401, 405)] == [[]] * 4
    assert credentials.find(docs.limit(0), {}).count() == 0 and credentials.fit(docs.limit(0)) == {}


def test_credentials_that_only_an_automaton_finds(make_docs):
    draw = random.Random(8)

    def key():
        """A made-up credential in a form that no pattern describes."""
        return "zq-" + "".join(draw.choices("0123456789", k=6)) + "-" + "".join(draw.choices("GHJKLMNPQR", k=12))

    labelled = [f"api_key = '{key()}'" for _ in range(300)]
    bare = [f"please use {key()} from now on" for _ in range(50)]
    clean = ["see section-12-of-the-manual", "a/path/to/some/file2 is here", "release_2024_final_version", "ABCDEFGHIJKLMNOPQ1"]
    docs = make_docs(labelled + bare + clean)
    automata = credentials.fit(docs)
    found = {r[0]: [tuple(s) for s in r[1]] for r in credentials.find(docs, automata).collect()}
    hits = [found[i] == [("format", 11, 33)] for i in range(300, 350)]
    assert sum(hits) >= 45 and not any(found[i] for i in range(350, 354))
    without = {r[0]: r[1] for r in credentials.find(docs, {}).collect()}
    assert not any(without[i] for i in range(300, 354))
    again = credentials.fit(docs.repartition(7))
    assert {k: a.counts for k, a in again.items()} == {k: a.counts for k, a in automata.items()}


def test_known_spans_hide_what_they_overlap():
    draw = random.Random(9)

    class Any:
        def accepts(self, form):
            return True

    parts = ["token=abcdefgh1", "a1" * 9, "f0" * 20, " ", "=", "x", "AKIA" + "Z7" * 8, "\n", "secret:", "/"]
    for _ in range(300):
        text = "".join(draw.choices(parts, k=12)).encode()
        known = [(b, e) for _, b, e, _ in credentials.known(text)]
        free = [
            ("format", m.start(), m.end())
            for m in re.finditer(credentials.CANDIDATE, text)
            if not any(b < m.end() and m.start() < e for b, e in known)
            and re.search(rb"[0-9]", m[0]) and re.search(rb"[A-Za-z]", m[0])
        ]
        assert [s for s in credentials.spans(text, {"any": Any()}) if s[0] == "format"] == free


def test_automaton_prefers_its_own_format():
    draw = random.Random(6)
    learned = credentials.Automaton([credentials.symbols(made_up("access", draw).encode()) for _ in range(300)])
    fresh = [credentials.symbols(made_up("access", draw).encode()) for _ in range(100)]
    assert sum(map(learned.accepts, fresh)) > 80
    assert not learned.accepts(credentials.symbols(b"some-ordinary-word-1"))


def test_language_of_unseen_texts(make_docs, prose):
    north, south = ("ska", "ju", "ford", "ing"), ("ello", "ione", "ta", "qua")
    texts = prose(*[60] * 30, stems=north) + prose(*[60] * 30, stems=south, seed=2)
    docs = make_docs(texts, langs=["no"] * 30 + ["it"] * 30)
    model = language.fit(docs, [b"ska", b"ford", b"ing", b"ello", b"ione", b"qua"])
    new = make_docs([*prose(5, 50, stems=north, seed=9), *prose(5, 50, stems=south, seed=9), None, "", "12 %", "x" * 5000])
    found = {r[0]: (r[1], r[2]) for r in language.predict(new, model).collect()}
    assert [found[i][0] for i in range(7)] == ["no", "no", "it", "it", "und", "und", "und"]
    assert all(0 <= score <= 1 for _, score in found.values()) and found[7][0] in ("no", "it")
    nothing = language.fit(docs.limit(0), [b"a"])
    assert {r[1] for r in language.predict(new, nothing).collect()} == {"und"}


def test_forward_pass_sums_all_segmentations():
    import numpy as np

    from tradesentry.llm.words import WordHasher

    model = language.Model.start(["x"], [b"ab", b"abc", b"bc"])
    chance = model.chances[0, 0]
    data = np.frombuffer(b"abc", np.uint8)
    read = WordHasher(lower=True).reader(data)
    lattice = language.Lattice(language.Finder(model.pieces), read, np.array([0]), np.array([3]))
    # abc, ab|c, a|bc and a|b|c.
    assert np.exp(lattice.logs(model.chances)[0, 0]) == pytest.approx(chance + 2 * chance**2 + chance**3)
    used = lattice.expected(model.chances, np.ones((1, 1))).sum()
    whole = chance + 2 * chance**2 + chance**3
    assert used == pytest.approx((chance + 4 * chance**2 + 3 * chance**3) / whole)


def test_toxic_words_and_new_forms_of_them_are_found(spark, prose):
    draw = random.Random(8)
    rows = []
    # "grobnik" and the stem "vexu" are made-up insults.
    for i, text in enumerate(prose(*[draw.randint(5, 150) for _ in range(800)], seed=3)):
        words, toxic = text.split(), int(i % 4 == 0)
        for _ in range(3 * toxic):
            insult = draw.choice(["grobnik", "vexu" + draw.choice(["la", "rem", "tik", "sol"])])
            words.insert(draw.randrange(len(words)), insult)
        rows.append((i, " ".join(words), toxic))
    docs = spark.createDataFrame(rows, "doc_id int, text string, toxic int")
    fitted = toxicity.fit(docs.filter("doc_id >= 200"))
    found = {r[0]: r[1] for r in toxicity.score(docs.filter("doc_id < 200"), fitted).collect()}
    right = sum((found[i] >= 0.5) == bool(toxic) for i, _, toxic in rows[:200])
    assert right >= 190
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "!"), (4, "ka lo " * 20000 + "Grobnik! grobnik grobnik")], "doc_id int, text string")
    found = {r[0]: r[1] for r in toxicity.score(odd, fitted).collect()}
    assert found[1] == found[2] == 0 and 0 <= found[3] <= 1 and found[4] > 0.5
    assert toxicity.score(odd, toxicity.fit(docs.limit(0))).count() == 4
