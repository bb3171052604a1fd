"""Personal data in texts: fixed patterns, plus secrets found by weak supervision.

Mail addresses, IP addresses, card and phone numbers follow fixed patterns. Secrets
such as access tokens have no fixed form. Several labelers vote on each candidate: a pattern, a
list of known beginnings, the words before it and its mix of characters. Expectation-maximisation
estimates how reliable each labeler is from how they agree over the whole corpus, and a classifier of
the candidate's looks is trained on the votes weighted that way. All work on texts is in SQL
expressions; only the counts of vote and feature patterns, a few hundred rows, reach the Spark driver.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierlake.llm.spans import matches

# A match can only begin where a run of its characters begins or the last match ended:
# saying so finds the same matches without trying every character of long runs.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++)(?:\.[0-9]++)(?:\.[0-9]++)",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
DIGITS = r"regexp_replace(x.hit, '[^0-9]', '')"
LUHN = f"""aggregate(transform(split(reverse({DIGITS}), ''), (d, i) ->
    CASE WHEN i % 2 = 0 THEN int(d) WHEN int(d) > 4 THEN 2 * int(d) - 9 ELSE 2 * int(d) END), 0, (a, d) -> a + d) % 10 = 0"""
VALID = {
    "email": "true",
    "ip": r"forall(split(x.hit, '[.]'), n -> length(ltrim('0', n)) <= 3 AND int('0' || right(n, 3)) <= 255)",
    "card": f"CASE WHEN length({DIGITS}) BETWEEN 14 AND 19 THEN {LUHN} ELSE false END",
    "phone": f"length({DIGITS}) BETWEEN 10 AND 15",
}
KINDS = [*PATTERNS, "secret"]

# Runs of 16 or more characters with a digit and a letter may be secrets. An equals sign can only
# pad their end: elsewhere it parts a key name from its value, which is judged alone.
RUN = "[A-Za-z0-9_/+-]"
CANDIDATE = (
    rf"(?<!{RUN})(?=[A-Za-z_/+-]*+[0-9])(?=[0-9_/+-]*+[A-Za-z])"
    rf"(?:{RUN}{{16,}}+(?:=++(?!{RUN}))?+|{RUN}{{15}}=++(?!{RUN})|{RUN}{{14}}==++(?!{RUN}))"
)
# Each labeler says 1 for a secret, -1 for none and 0 if it has no opinion.
LABELERS = {
    "pattern": "CASE WHEN x.hit RLIKE '^([0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{64})$' THEN 1 ELSE 0 END",
    "known_beginning": "CASE WHEN x.hit RLIKE '^(AKIA|ASIA|gh[pousr]_|sk[-_]|pk[-_]|xox[abprs]-|eyJ|AIza|glpat-)' THEN 1 ELSE 0 END",
    "words_before": r"CASE WHEN x.before RLIKE '(token|secret|passw(or)?d|api[ _-]?key|credential|bearer)[\x22\x27 :=]*$' THEN 1 WHEN x.before RLIKE '[/.@]$' THEN -1 ELSE 0 END",
    "mixture": "CASE WHEN x.hit RLIKE '[0-9][A-Za-z]+[0-9]+[A-Za-z]+[0-9]' THEN 1 WHEN x.hit RLIKE '^[A-Za-z]+[0-9]{1,4}$' THEN -1 ELSE 0 END",
}
FEATURES = {
    "long": "length(x.hit) >= 32",
    "hexadecimal": "x.hit RLIKE '^[0-9a-f]+$'",
    "many_digits": "length(regexp_replace(x.hit, '[^0-9]', '')) * 5 >= length(x.hit)",
    "many_changes": "x.hit RLIKE '[0-9][A-Za-z]+[0-9]+[A-Za-z]+[0-9]'",
    "separators": "x.hit RLIKE '[-_/+=].*[-_/+=]'",
    "assigned": r"x.before RLIKE '[=:][\x22\x27 ]*$'",
    "quoted": r"x.before RLIKE '[\x22\x27]$'",
}


def _base_spans() -> Column:
    """Valid matches of the fixed patterns, ordered by start, then by kind."""
    kinds = [
        F.expr(f"transform(filter({kind}, x -> {VALID[kind]}), x -> struct(x.start, {rank} AS rank, x.stop))")
        for rank, kind in enumerate(PATTERNS)
    ]
    return F.array_sort(F.concat(*kinds))


def _reliability(votes: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Probability that each vote pattern means a secret, by expectation-maximisation.

    Labelers are taken to err independently; each has its own chances of saying 1, 0
    or -1 for secrets and for others. The start is the majority of the votes.
    """
    said = np.stack([votes == v for v in (-1, 0, 1)]).astype(float)
    secret = 1 / (1 + np.exp(-2.0 * votes.sum(axis=1)))
    for _ in range(50):
        log_odds = np.zeros(len(votes))
        for chance, sign in ((secret, 1), (1 - secret, -1)):
            share = np.einsum("vpl,p->vl", said, weight * chance) + 1
            share /= share.sum(axis=0)
            log_odds += sign * (np.einsum("vpl,vl->p", said, np.log(share)) + np.log((weight * chance).sum() + 1))
        secret = 1 / (1 + np.exp(-np.clip(log_odds, -30, 30)))
    return secret


def _classifier(features: np.ndarray, secret: np.ndarray, weight: np.ndarray) -> list[float]:
    """Logistic regression on soft labels by Newton steps: bias, then one weight per feature."""
    x = np.column_stack([np.ones(len(features)), features]).astype(float)
    w = np.zeros(x.shape[1])
    scale = weight / max(weight.sum(), 1) * 1000
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        curve = (x * (scale * p * (1 - p))[:, None]).T @ x + np.eye(len(w))
        w += np.linalg.solve(curve, x.T @ (scale * (secret - p)) - w)
    return [float(v) for v in w]


def _secret_rule(texts: DataFrame) -> str:
    """SQL condition on a candidate ``x``, learned from all candidates of the corpus."""
    columns = [*(f"{v} AS vote_{n}" for n, v in LABELERS.items()), *(f"int({f}) AS is_{n}" for n, f in FEATURES.items())]
    names = [c.rsplit(" AS ", 1)[1] for c in columns]
    seen = texts.select(F.explode_outer(matches("text", CANDIDATE)).alias("x")).where("x IS NOT NULL").selectExpr(*columns).groupBy(*names).count().orderBy(*names).collect()
    if not seen:
        return "false"
    rows = np.array([tuple(r) for r in seen], float)
    votes, features, weight = rows[:, : len(LABELERS)], rows[:, len(LABELERS) : -1], rows[:, -1]
    bias, *weights = _classifier(features, _reliability(votes, weight), weight)
    return " + ".join([f"{bias!r}D", *(f"{w!r}D * int({f})" for w, f in zip(weights, FEATURES.values()))]) + " > 0"


def _written(spans: str) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    kinds = ", ".join(f"'{k}'" for k in KINDS)
    return F.expr(f"array_join(transform({spans}, s -> concat_ws(':', array({kinds})[s.rank], s.start, s.stop)), ',')")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Spans of personal data in every whole text, in code points with the end exclusive.

    Takes ``doc_id`` and ``text``; a null text is empty. Returns the numbers ``n_email``, ``n_ip``,
    ``n_card`` and ``n_phone``, ``base_sha256`` (checksum of these spans as text), ``spans`` (all
    spans with secrets, as ``kind:start:end`` in order, comma-joined) and ``n_secret``.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rule = _secret_rule(texts)
    secrets = f"transform(filter(secret, x -> {rule}), x -> struct(x.start, {KINDS.index('secret')} AS rank, x.stop))"
    found = (
        texts.select("doc_id", *(matches("text", p).alias(k) for k, p in PATTERNS.items()), matches("text", CANDIDATE).alias("secret"))
        .select("doc_id", _base_spans().alias("base"), F.expr(secrets).alias("secret"))
        .withColumn("every", F.array_sort(F.concat("base", "secret")))
    )
    counts = [F.expr(f"size(filter(base, s -> s.rank = {i}))").cast("long").alias(f"n_{k}") for i, k in enumerate(PATTERNS)]
    return found.select(
        "doc_id",
        *counts,
        F.sha2(_written("base").cast("binary"), 256).alias("base_sha256"),
        _written("every").alias("spans"),
        F.size("secret").cast("long").alias("n_secret"),
    )
