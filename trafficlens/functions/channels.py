"""Marketing channel assignment by ordered rules.

The source / medium label is filled (null or empty becomes '(not set)'),
lower-cased with full Unicode case mapping, and tested against an ordered
rule list; the first rule that holds gives the channel. Tests are plain
substring or equality tests over the whole text: no word boundaries and no
split into source and medium. The rule list is folded into a single
``CASE WHEN`` expression, so classification stays inside whole-stage codegen.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from trafficlens.functions.cleaning import fill_not_set

TESTS = ("equals_any", "contains_any", "contains_all")


@dataclass(frozen=True)
class ChannelRule:
    """One rule: ``test`` over ``terms`` yields ``channel``."""

    test: str
    terms: tuple[str, ...]
    channel: str

    def __post_init__(self) -> None:
        if self.test not in TESTS:
            raise ValueError(f"unknown rule test {self.test!r}; expected one of {TESTS}")


# The built-in channel definitions, in the order they are tested; the first
# match wins. Rule 5 yields the default channel on purpose: it keeps those
# sources out of rules 6 to 9.
DEFAULT_RULES: tuple[ChannelRule, ...] = (
    ChannelRule("equals_any", ("(not set)", "", "none"), "Not Set"),
    ChannelRule("contains_any", ("(direct) / (none)",), "Direct"),
    ChannelRule("contains_all", ("insider", "insite"), "Organic"),
    ChannelRule("contains_any", ("insider", "pushnews", "firebase"), "CRM"),
    ChannelRule("contains_any", ("insite", "emkt", "whatsapp"), "Others"),
    ChannelRule("contains_any", ("cpc", "display", "paid"), "Paid"),
    ChannelRule("contains_any", ("organic",), "Organic"),
    ChannelRule("contains_any", ("referral",), "Referral"),
    ChannelRule("contains_any", ("blog",), "Blog"),
)
DEFAULT_CHANNEL = "Others"

CHANNELS = ("Not Set", "Direct", "Organic", "CRM", "Others", "Paid", "Referral", "Blog")


def rules_from_spec(spec: Sequence[Sequence]) -> tuple[ChannelRule, ...]:
    """Build rules from ``(test, terms, channel)`` triples, e.g. from a config file."""
    return tuple(ChannelRule(str(t), tuple(str(x) for x in terms), str(ch)) for t, terms, ch in spec)


def _rule_condition(text: Column, rule: ChannelRule) -> Column:
    terms = [t.lower() for t in rule.terms]
    if not terms:
        return F.lit(rule.test == "contains_all")
    if rule.test == "equals_any":
        return text.isin(terms)
    hits = [F.instr(text, t) > 0 for t in terms]
    out = hits[0]
    for h in hits[1:]:
        out = (out & h) if rule.test == "contains_all" else (out | h)
    return out


def normalized_source(source_medium: str | Column) -> Column:
    """The filled, lower-cased label that the rules test."""
    return F.lower(fill_not_set(source_medium))


def classify_channel(
    source_medium: str | Column,
    rules: Sequence[ChannelRule] = DEFAULT_RULES,
    default: str = DEFAULT_CHANNEL,
) -> Column:
    """Channel of a raw (unfilled) source / medium column."""
    text = normalized_source(source_medium)
    expr = None
    for rule in rules:
        cond = _rule_condition(text, rule)
        expr = F.when(cond, F.lit(rule.channel)) if expr is None else expr.when(cond, F.lit(rule.channel))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def matching_rule(source_medium: str | Column, rules: Sequence[ChannelRule] = DEFAULT_RULES) -> Column:
    """1-based number of the rule that decides the channel; ``len(rules) + 1`` for the default."""
    text = normalized_source(source_medium)
    expr = None
    for i, rule in enumerate(rules, start=1):
        cond = _rule_condition(text, rule)
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    fallback = F.lit(len(rules) + 1)
    return fallback if expr is None else expr.otherwise(fallback)


def rule_channel_table(rules: Sequence[ChannelRule] = DEFAULT_RULES, default: str = DEFAULT_CHANNEL) -> list[tuple[int, str]]:
    """``(rule number, channel)`` pairs, the default included as the last rule."""
    return [(i, r.channel) for i, r in enumerate(rules, start=1)] + [(len(rules) + 1, default)]
