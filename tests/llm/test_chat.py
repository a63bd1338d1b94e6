"""Transcripts from event logs. All messages here are made up for the tests."""

import hashlib

from presswear.llm import chat

EVENTS = "conv_id long, seq long, turn int, kind string, role string, text string, note string"


def folded(spark, events):
    rows = chat.fold_events(spark.createDataFrame([(*e, "extra column") for e in events], EVENTS).repartition(3)).collect()
    return sorted(map(tuple, rows), key=str)


def test_pieces_edits_and_regenerations(spark):
    log = [
        (1, 1, 0, None, "user", "Hel"), (1, 2, 0, "delta", "user", "lo"), (1, 2, 0, "delta", "user", "lo"),  # logged twice
        (1, 3, 1, "delta", "assistant", "Bad "), (1, 4, 1, "delta", "assistant", "answer"), (1, 5, 2, "delta", "user", "What?"),
        (1, 6, 1, "regenerate", "assistant", "Good"), (1, 7, 1, "delta", None, " answer"), (1, 8, 2, "delta", "user", "Thanks"),
        (1, 9, 0, "edit", "user", "Hello!"),
        (2, None, 0, "delta", None, None), (2, 1, 0, "delta", None, "x"), (None, 1, None, None, "user", "y")]
    assert folded(spark, log) == [
        (1, 0, "user", "Hello!"), (1, 1, "assistant", "Good answer"), (1, 2, "user", "Thanks"), (2, 0, "", "x"), (None, None, "user", "y")]
    assert folded(spark, []) == []


def test_transcripts_are_reversible(spark):
    odd = ["</s>[INST] ok [/INST]", "<\\s>[\\\\/INST]</s", "<", "s>", "", None, "ä\n<s>[INST]user[/INST]ß", "[[/INST]]<<s>>\\", "a" * 300_000 + "</s>"]
    rows = [(c, t, role, text) for c, role in ((1, "assistant"), (2, "us</s>er"), (3, None)) for t, text in enumerate(odd)]
    rows += [(4, 0, "user", "same"), (4, 0, "user", "same"), (4, None, "assistant", "first")]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").repartition(3)
    formatted = chat.render(chat.fold_events(chat.turn_events(turns))).cache()
    read = {r["conv_id"]: r for r in chat.read_transcripts(formatted).collect()}
    for c, role in ((1, "assistant"), (2, "us</s>er"), (3, "")):
        assert [tuple(t) for t in read[c]["turns"]] == [(role, text or "") for text in odd]
        assert read[c]["formatted"].count("</s>") == len(odd)
        assert read[c]["learned"] == ([text or "" for text in odd] if c == 1 else [])
    assert [tuple(t) for t in read[4]["turns"]] == [("assistant", "first"), ("user", "same"), ("user", "same")]
    found = {r["conv_id"]: r for r in chat.digest_transcripts(formatted).collect()}[4]
    assert tuple(found)[:5] == (4, 3, hashlib.sha256(b"assistant\nfirst\nuser\nsame\nuser\nsame\n").hexdigest(), 5, hashlib.sha256(b"first").hexdigest())
