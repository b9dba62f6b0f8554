"""Licence scans through a positional index of rare words, in built-in functions only.

The index lists, for the words of highest IDF in each notice, where in which notices they stand. A
text looks up those of its words that are in the index, and each posting votes for a notice and the
place where it would start. Where two postings agree, the whole wording and its key phrases are
verified. So many words are indexed that no match can do without two of them, and none is missed.

The index is a constant of the plan and each text is scanned by itself, so nothing is shuffled.
"""

import json
import re
import sys
from collections import Counter, defaultdict
from collections.abc import Callable, Sequence
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokewise.llm.frames import unwrap_rows, wrap_rows
from spokewise.llm.licence_notices import LICENCES, MENTIONS, NoticeTemplate
from spokewise.llm.texts import ascii_lower, text_or_empty

# In lower-cased text: a run of digits, a to z and anything beyond ASCII.
WORD_PATTERN = f"[a-z0-9{chr(0x80)}-{chr(sys.maxunicode)}]+"
# A key phrase may reach this many words beyond the place that the wording takes.
PHRASE_SLACK = 3
MAX_INDEX_BYTES = 16 * 2**20

_TEMPLATE_TYPE = (
    "struct<label string, words array<string>, idfs array<int>, total int, least_share double, "
    "phrases array<string>>"
)


def _tokenize(text: str) -> list[str]:
    return re.findall(WORD_PATTERN, text.encode().lower().decode())


def build_templates(notices: Sequence[NoticeTemplate]) -> list[dict]:
    """Each notice's words with their IDF among the notices, in thousandths for exact sums."""
    wordings = [_tokenize(notice.text) for notice in notices]
    if not wordings or min(map(len, wordings)) < 2:
        raise ValueError("there must be a notice, and each needs two words or more")
    holders = Counter(word for words in wordings for word in set(words))
    idf = {
        word: round(1000 * log(1 + len(notices) / count))
        for word, count in holders.items()
    }
    return [
        {
            "label": notice.label,
            "words": words,
            "idfs": [idf[word] for word in words],
            "total": sum(idf[word] for word in words),
            "least_share": notice.least_share,
            "phrases": [
                f" {' '.join(_tokenize(phrase))} " for phrase in notice.key_phrases
            ],
        }
        for notice, words in zip(notices, wordings)
    ]


def _build_inverted_index(templates: list[dict]) -> dict[str, list[int]]:
    """Each rare word's postings, each as the vote that it casts if the word opens the text.

    A vote is one number: the start times the count of templates, plus the template.
    """
    postings = defaultdict(list)
    for number, template in enumerate(templates):
        words, idfs, total = template["words"], template["idfs"], template["total"]
        unindexed = total
        for place in sorted(
            range(len(words)), key=lambda at: (-idfs[at], -len(words[at]))
        ):
            postings[words[place]].append(number - place * len(templates))
            unindexed -= idfs[place]
            if (unindexed + max(idfs)) / total < template["least_share"]:
                break
    return postings


def _json_literal(value: list | dict, data_type: str) -> Column:
    text = json.dumps(value)
    if len(text) > MAX_INDEX_BYTES:
        raise ValueError(
            "these notices are too many for one index; scan for them in parts"
        )
    return F.from_json(F.lit(text), data_type)


def _bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body` of a value that is computed once, however often `body` uses it."""
    return F.transform(F.array(value), body)[0]


def _find_candidates(words: Column, templates: list[dict]) -> Column:
    """The votes that two or more postings agree on, in the order of their starts."""
    postings = _build_inverted_index(templates)
    index = _json_literal(postings, "map<string, array<long>>")

    def votes_of(word: Column, place: Column) -> Column:
        shift = place.cast("long") * len(templates)
        return F.when(
            word.isin(*postings), F.transform(index[word], lambda vote: vote + shift)
        )

    def seconded(votes: Column) -> Column:
        return F.array_distinct(
            F.filter(votes, lambda vote, at: F.get(votes, at + 1) == vote)
        )

    return _bind_once(
        F.sort_array(F.flatten(F.array_compact(F.transform(words, votes_of)))), seconded
    )


def _verify_match(words: Column, template: Column, start: Column) -> Column:
    """The match of a template at a start, or null if it fails."""

    def idf_if_in_place(word: Column, at: Column) -> Column:
        return F.when(F.get(words, start + at) == word, template["idfs"][at]).otherwise(
            0
        )

    in_place = F.transform(template["words"], idf_if_in_place)
    share = (
        F.aggregate(in_place, F.lit(0), lambda total, idf: total + idf)
        / template["total"]
    )
    end = start + F.size(template["words"])
    first = F.greatest(start - PHRASE_SLACK, F.lit(0))
    nearby = F.array_join(F.slice(words, first + 1, end + PHRASE_SLACK - first), " ")
    passage = F.concat(F.lit(" "), nearby, F.lit(" "))
    has_phrases = F.forall(template["phrases"], lambda phrase: passage.contains(phrase))
    match = F.struct(
        template["label"].alias("label"),
        F.greatest(start, F.lit(0)).cast("long").alias("start"),
        F.least(end, F.size(words)).cast("long").alias("end"),
        share.alias("score"),
    )
    return F.when((share >= template["least_share"]) & has_phrases, match)


def with_licences(
    documents: DataFrame,
    notices: Sequence[NoticeTemplate] = (*MENTIONS, *LICENCES),
    text_column: str = "text",
) -> DataFrame:
    """Add `n_words` and `licences`, every place in each whole text at which a notice matches.

    A match has the notice's `label`, the words from `start` up to `end`, counted from 0, and a
    `score`, the IDF-weighted share of the wording that stands in its place. Matches come in text
    order and may overlap. A null or empty text has no words and no matches. Repeated rows stay,
    and no rows give no rows.
    """
    templates = build_templates(notices)
    catalogue = _json_literal(templates, f"array<{_TEMPLATE_TYPE}>")

    def scan(words: Column) -> Column:
        def match(vote: Column) -> Column:
            template = catalogue[F.pmod(vote, F.lit(len(templates))).cast("int")]
            start = F.floor(vote / len(templates)).cast("int")
            return _bind_once(
                template, lambda chosen: _verify_match(words, chosen, start)
            )

        matches = F.array_compact(
            F.transform(_find_candidates(words, templates), match)
        )
        return F.struct(
            F.size(words).cast("long").alias("n_words"), matches.alias("licences")
        )

    words = F.regexp_extract_all(
        ascii_lower(text_or_empty(text_column)), F.lit(WORD_PATTERN), 0
    )
    scanned = wrap_rows(documents, scan=_bind_once(words, scan)).select("row", "scan.*")
    return unwrap_rows(scanned, "n_words", "licences")
