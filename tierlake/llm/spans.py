"""Positions of regular-expression matches, as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters before a match that are kept as its context.
CONTEXT = 24
# Matches whose lengths are added up at a time.
BLOCK = 256


def _let(name: str, value: str, body: str) -> str:
    """``body`` with ``name`` standing for ``value``, which is worked out once."""
    return f"get(transform(array({value}), {name} -> {body}), 0)"


def matches(text: str, pattern: str) -> Column:
    """All leftmost, non-overlapping matches of ``pattern`` in the column named ``text``.

    An array of structs: ``start`` and ``stop`` in code points (stop exclusive), ``hit``, the
    matched text, and ``before``, the characters just before it in lower case. The
    pieces between the matches give the positions. Their lengths are added up
    within blocks, then over the blocks, so a text may have very many matches.
    """
    p = "r'" + pattern.replace("'", r"\x27") + "'"
    found = f"""filter(
        zip_with(split({text}, {p}, -1), regexp_extract_all({text}, {p}, 0), (piece, hit) ->
            struct(char_length(piece) + char_length(hit) AS step, lower(right(piece, {CONTEXT})) AS before, hit)),
        x -> x.hit IS NOT NULL)"""
    blocks = f"transform(sequence(0, size(found), {BLOCK}), i -> slice(found, i + 1, {BLOCK}))"
    begins = "aggregate(blocks, array(0), (acc, b) -> concat(acc, array(element_at(acc, -1) + aggregate(b, 0, (n, x) -> n + x.step))))"
    stops = f"""flatten(transform(blocks, (b, k) ->
        slice(aggregate(b, array(begins[k]), (acc, x) -> concat(acc, array(element_at(acc, -1) + x.step))), 2, {BLOCK})))"""
    # Short pieces leave room for the matches before them, each of which has a character at least.
    context = f"""if(char_length(x.before) = {CONTEXT} OR i = 0, x.before, right(concat(array_join(transform(
        slice(found, greatest(i - {CONTEXT - 1}, 1), least(i, {CONTEXT})), y -> concat(y.before, lower(y.hit))), ''), x.before), {CONTEXT}))"""
    spans = f"""transform(found, (x, i) ->
        struct(stops[i] - char_length(x.hit) AS start, stops[i] AS stop, x.hit AS hit, {context} AS before))"""
    return F.expr(_let("found", found, _let("blocks", blocks, _let("begins", begins, _let("stops", stops, spans)))))
