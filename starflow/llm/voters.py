"""Lexicon- and regex-based labeling functions (voters) for toxicity.

A term is either a whole lowercase word or a stem ending in ``*``, which matches one or more further letters.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Mapping, Sequence

import ahocorasick

# Common abusive terms in English. The label model estimates each lexicon's accuracy on a given corpus.
LEXICONS = {
    "insults": """cretin cretins dimwit dumbass idiot idiotic idiots imbecile imbeciles jackass loser losers moron
        moronic morons nitwit scumbag scumbags""".split(),
    "contempt": "brainless despicable disgusting dumb pathetic repulsive stupid vile worthless".split(),
    "name_calling": "clown clowns filth freak lowlife scum subhuman trash vermin".split(),
    "profanity": """asshole assholes bastard bastards bitch bitch* bullshit dickhead fuck fuck* motherfuck* shit
        shitty""".split(),
}
# Abusive phrases. Each pattern starts with a literal prefix so the regex engine can skip ahead to it.
PATTERNS = {
    "personal_attack": r"you(?:'re| are)? (?:such |so |an? ){1,2}"
    r"(?:disgrace|failure|fool|idiot|joke|loser|moron|waste of)\b",
    "threat": r"ll (?:beat|destroy|hunt|hurt|kill|shoot|stab) (?:you|your)\b",
    "death_wish": r"you(?: should| deserve to) (?:die|burn|rot)\b|yourself(?<=kill yourself)|you(?<=hope you) die\b",
    "silencing": r"shut (?:up|your (?:face|mouth)|the \w+ up)\b",
    "masked_profanity": r"\*(?<=\b[fsb]\*)\*{0,3}(?:c?k|i?t|t?ch)(?:ing|ed|er)?\b",
}
LEARNED_LEXICON = "learned"
# The density voters fire when there is more than one hit per this many characters.
_DENSE_THRESHOLD = 1500


class Voters:
    """Counts lexicon and pattern matches in a text and converts the counts to votes.

    Each lexicon and pattern is a voter that fires on any hit. The pool of predefined lexicons and patterns
    and the ``LEARNED_LEXICON`` each add two stricter voters: one for repeated hits and one for hit density.

    Attributes:
        signals: The terms and pattern names that are counted. ``extra_terms`` are counted but do not vote.
        groups: The signal IDs (indices into ``signals``) for each lexicon and pattern.
    """

    def __init__(
        self,
        lexicons: Mapping[str, Sequence[str]],
        patterns: Mapping[str, str],
        extra_terms: Sequence[str] = (),
    ):
        terms = sorted(
            {term for lexicon in (*lexicons.values(), extra_terms) for term in lexicon}
        )
        term_ids = {term: signal_id for signal_id, term in enumerate(terms)}
        self.signals = [*terms, *patterns]
        self._patterns = dict(
            enumerate(map(re.compile, patterns.values()), start=len(terms))
        )
        self.groups = {
            name: {term_ids[term] for term in lexicon}
            for name, lexicon in lexicons.items()
        }
        self.groups |= {
            name: {signal_id} for name, signal_id in zip(patterns, self._patterns)
        }
        predefined_ids = set().union(
            *(group for name, group in self.groups.items() if name != LEARNED_LEXICON)
        )
        self.pools = {
            "given": predefined_ids,
            LEARNED_LEXICON: self.groups.get(LEARNED_LEXICON, set()),
        }
        self.names = [
            *self.groups,
            *(
                f"{pool}_{rule}"
                for pool in self.pools
                for rule in ("repeated", "dense")
            ),
        ]

        self._automaton = ahocorasick.Automaton()
        for literal in {term.removesuffix("*") for term in terms}:
            self._automaton.add_word(
                literal,
                (len(literal), term_ids.get(literal), term_ids.get(f"{literal}*")),
            )
        self._automaton.make_automaton()

    def count(self, text: str | None) -> Counter[int]:
        """Count the occurrences of each signal in the full text."""
        text, counts = f" {(text or '').lower()} ", Counter()
        for end_index, (length, word_id, stem_id) in (
            self._automaton.iter(text) if len(self._automaton) else ()
        ):
            if not text[end_index - length].isalpha():
                counts[stem_id if text[end_index + 1].isalpha() else word_id] += 1
        del counts[None]
        counts.update(
            signal_id
            for signal_id, pattern in self._patterns.items()
            for _ in pattern.finditer(text)
        )
        return counts

    def vote(self, counts: Mapping[int, int], text_length: int) -> list[bool]:
        """Return whether each voter in ``names`` fires, given a text's signal counts and length in characters."""
        votes = [not group.isdisjoint(counts) for group in self.groups.values()]
        for pool in self.pools.values():
            hits = sum(
                count for signal_id, count in counts.items() if signal_id in pool
            )
            votes += [hits > 1, hits * _DENSE_THRESHOLD > text_length]
        return votes
