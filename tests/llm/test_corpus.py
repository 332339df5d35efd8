"""Source mixing, byte-pair encoding, chat repair and the pipeline. Texts and chats are made up for the tests."""

from __future__ import annotations

import itertools
import os

import pytest

from tradesentry.llm import bpe, chat, mixing


def test_targets_share_by_weight_and_stop_at_three_times_the_size():
    found = mixing.targets({"a": 10, "b": 100, None: 100})
    assert found["a"] == 30 and found["b"] == pytest.approx(120) and found[None] == pytest.approx(60)
    assert mixing.targets({}) == {} and mixing.targets({"a": 0}) == {"a": 0}


def test_flow_repeats_words_only_where_it_must():
    both, one = frozenset("ab"), frozenset("a")
    # Source b can only be served by the shared documents, so a must take its own.
    assert mixing.route({both: 100, one: 100}, {"a": 100, "b": 100}) == {both: 100, one: 100}
    # A third use of a's own words costs more than a second use of the shared ones.
    found = mixing.route({both: 100, one: 10}, {"a": 30, "b": 150})
    assert sum(found.values()) == 180 and found[one] <= 20


def test_mix_comes_near_its_targets(make_docs, prose):
    sources = ["a", "b", "c", None]
    texts = [*prose(*range(1, 401)), None, ""]
    docs = make_docs(texts, [sources[i % 4] for i in range(len(texts))]).withColumnRenamed("lang", "copies")
    sized = mixing.sized(docs)
    planned = mixing.plan(sized)
    goal, taken = planned[3], dict.fromkeys(sources, 0)
    for row in mixing.copies(sized, planned).collect():
        assert 0 <= row["copies"] <= 3
        taken[row["sources"][0]] += row["copies"] * row["size"]
    assert all(abs(taken[s] - goal[s]) <= 200 for s in sources)
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns
    assert sum(len((r["text"] or "").split()) for r in mixed.collect()) == sum(taken.values())
    assert mixing.mix(docs.limit(0)).count() == 0


@pytest.fixture(scope="module")
def vocabulary_file():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "byte_bpe_50k.json")


def test_encoding_equals_plain_merging_and_decodes_back(make_docs, prose, vocabulary_file):
    tokenizers = pytest.importorskip("tokenizers")
    plain = tokenizers.Tokenizer.from_file(vocabulary_file)
    texts = ["", None, " ", "a", " a", "a ", "it's  two\n\n spaces \t", "naïve Ωmega 東京 1234567", "<|endoftext|>x <|endoftext|>"]
    texts += ["\u0085a b　 c", "aaaaaaaaaaaaaaaaa " * 50, "-" * 300, "🙂🙂 é", *prose(300, 4000)]
    vocabulary = bpe.Vocabulary.load(vocabulary_file)
    docs = make_docs(texts)
    found = {r["doc_id"]: r for r in bpe.round_trip(docs, vocabulary).collect()}
    for i, text in enumerate(texts):
        assert found[i]["tokens"] == plain.encode(text or "", add_special_tokens=False).ids
        assert found[i]["decoded"] == (text or "")
    again = bpe.decode(bpe.encode(docs, vocabulary), vocabulary)
    assert {r["doc_id"]: r["decoded"] for r in again.collect()} == {i: t or "" for i, t in enumerate(texts)}


def test_broken_bytes_decode_to_replacement_characters(spark, vocabulary_file):
    vocabulary = bpe.Vocabulary.load(vocabulary_file)
    half = vocabulary.tokens["é".encode()[:1]]
    rows = spark.createDataFrame([([half, vocabulary.tokens[b"a"]],), (None,), ([],)], "tokens array<int>")
    assert [r["decoded"] for r in bpe.decode(rows, vocabulary).collect()] == ["�a", None, ""]


def cheapest(roles):
    """The least cost of a legal conversation, by trying every sequence of steps."""
    best = 99
    ways = [(state, 0) for state in chat.STATES[:1]]
    for role in roles:
        steps = chat.STEPS.get(role, chat.STEPS[None])
        ways = [
            (after, cost + steps[chat.STATES.index(before)][j].cost)
            for before, cost in ways
            for j, after in enumerate(chat.STATES)
            if steps[chat.STATES.index(before)][j].cost < 99
        ]
    for state, cost in ways:
        best = min(best, cost + chat.INSERT * len(chat.CLOSING[state]))
    return best


def test_repairs_are_legal_and_cheapest():
    for n in range(1, 5):
        for roles in itertools.product(["system", "user", "assistant", None], repeat=n):
            steps = chat.repair(list(roles))
            turns = [t for s in steps for t in ([s.inserted] if s.inserted else []) + ([] if s.merged else [s.role])]
            turns += chat.CLOSING[turns[-1]]
            assert all(b in chat.FOLLOWS[a] for a, b in itertools.pairwise(["", *turns])) and turns[-1] == "assistant"
            assert sum(s.cost for s in steps) + chat.INSERT * len(chat.CLOSING[steps[-1].role]) == cheapest(roles)


def test_a_conversation_over_many_tasks_is_repaired_as_one(spark):
    roles = ["user", "user", "assistant", "assistant", "bot", None, "system"]
    long = [(1, i, roles[(i * i + i // 3) % 7], f"t{i}") for i in range(2000)]
    short = [(c, i, roles[((c or 0) + i) % 7], None) for c in (None, 0, 2, 3) for i in range(c or 5)]
    turns = spark.createDataFrame(long + short, "conv_id int, turn int, role string, text string")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = chat.format_chats(turns).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(found) == len(long) + len(short)
    chats = {}
    for row in sorted(found, key=lambda r: (r["conv_id"] or -1, r["turn"])):
        chats.setdefault(row["conv_id"], []).append(row)
    for rows in chats.values():
        text = "".join(r["rendered"] for r in rows)
        spoken = [part.split("|>")[0] for part in text.split("<|")[1::2]]
        assert all(b in chat.FOLLOWS[a] for a, b in itertools.pairwise(["", *spoken])) and spoken[-1] == "assistant"
        best = chat.costs([r["given_role"] for r in rows])[0]
        least = min(c + chat.INSERT * len(chat.CLOSING[s]) for c, s in zip(best, chat.STATES, strict=True))
        paid = sum(chat.MERGE * ("merge" in r["change"]) + chat.RELABEL * ("relabel" in r["change"]) for r in rows)
        paid += chat.INSERT * (sum(r["inserted"] is not None for r in rows) + len(chat.CLOSING[rows[-1]["role"]]))
        assert paid == least
    assert chat.format_chats(turns.limit(0)).count() == 0


def test_pipeline_runs_over_odd_and_empty_documents(spark, make_docs, prose, vocabulary_file, tmp_path):
    import corpus_pipeline

    good = prose(100, 120, 90)
    texts = [*good, good[0], good[1] + " more", None, "", "short", *prose(*[80] * 30, seed=4)]
    make_docs(texts, ["a", "b", None, "a"] + ["a"] * (len(texts) - 4)).write.parquet(str(tmp_path / "documents.parquet"))
    found = corpus_pipeline.run(spark, str(tmp_path)).collect()
    ids = {r["doc_id"] for r in found}
    assert not ids & {0, 4, 5, 6, 7} and all(r["decoded"] == texts[r["doc_id"]] for r in found)
    empty = spark.read.parquet(str(tmp_path / "documents.parquet")).limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, str(tmp_path)).count() == 0
