"""Detect each file's licence from its own notice, falling back to the nearest licence file.

Notices are matched to templates by cosine similarity of sparse TF-IDF vectors, in the task that
reads the file. Only paths and match results are shuffled to resolve inherited licences.
"""

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statloom.llm.batches import as_strings, text_udf
from statloom.llm.licence_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from statloom.operators.joins import join_lookup
from statloom.sources.scratch import materialize_parquet

LICENCE_FILE_NAME = r"(?i)^((un)?licen[cs]e|copying)([-._].*)?$"

# The first line of a notice must contain one of these keywords.
LICENCE_KEYWORDS = (
    "licen",
    "rights reserved",
    "permission",
    "redistribut",
    "public domain",
    "commons",
    "cc by",
)

# Maximum number of lines in a header notice. Licence files are also matched on their full text.
MAX_NOTICE_LINES = 16

_TERM = re.compile(r"[0-9]+(?:\.[0-9]+)*|[^\W\d_]+")
_SENTENCE_END = re.compile(r"(?<=[^\W\d_]{2}[.!?])\s+|(?<=[0-9][.!?])\s+")


class LicenceMatcher:
    """An inverted index over the unigrams and bigrams of ``(licence, text)`` templates.

    A term's weight decreases with the number of licences that use it. Out-of-vocabulary terms get
    the maximum weight, so unrelated text containing a few known words does not match.
    """

    def __init__(
        self, templates: Iterable[tuple[str, str]] = TEMPLATES, min_cosine: float = 0.7
    ):
        self.min_cosine = min_cosine
        term_counts = [
            (licence, _count_terms(_tokenise(text))) for licence, text in templates
        ]
        self._licences = [licence for licence, _ in term_counts]
        licence_terms = {
            (licence, term) for licence, terms in term_counts for term in terms
        }
        doc_freqs = Counter(term for _, term in licence_terms)
        n_licences = len(set(self._licences))
        self._idf = {
            term: 1 + math.log(n_licences / n) for term, n in doc_freqs.items()
        }
        self._unknown_idf = max(self._idf.values(), default=1.0)
        self._longest = max((counts.total() for _, counts in term_counts), default=0)
        self._postings = defaultdict(list)
        for template_id, (_, counts) in enumerate(term_counts):
            for term, weight in self._vector(counts)[0].items():
                self._postings[term].append((template_id, weight))

    def nearest(self, words: list[str]) -> tuple[str | None, float, float]:
        """Return the nearest template's licence and cosine similarity, and the query's L2 norm."""
        vector, norm = self._vector(_count_terms(words))
        scores = Counter()
        for term, weight in vector.items():
            for template_id, template_weight in self._postings.get(term, ()):
                scores[template_id] += weight * template_weight
        if not scores:
            return None, 0.0, norm
        best_id = min(
            scores, key=lambda template_id: (-scores[template_id], template_id)
        )
        return self._licences[best_id], min(scores[best_id], 1.0), norm

    def match(
        self, text: str, include_full_text: bool = False
    ) -> tuple[str | None, float | None]:
        """Return the licence declared anywhere in the text and its cosine similarity.

        If several notices match, prefer the one with the most matching text. Any licence grant
        takes precedence over "All rights reserved". Return ``(None, None)`` if nothing matches.
        """
        passages = [
            *self._passages(text.lower()),
            *([_tokenise(text)] if include_full_text else []),
        ]
        matches = [
            (licence != ALL_RIGHTS_RESERVED, cosine**2 * norm, licence, cosine)
            for licence, cosine, norm in map(self.nearest, passages)
            if cosine >= self.min_cosine
        ]
        return max(matches)[2:] if matches else (None, None)

    def _passages(self, text: str) -> Iterator[list[str]]:
        """Yield tokenised keyword sentences and candidate line spans starting at a keyword line."""
        if not _has_licence_keyword(text):
            return
        lines = text.splitlines()
        for start in (
            index for index, line in enumerate(lines) if _has_licence_keyword(line)
        ):
            yield from map(
                _tokenise,
                filter(_has_licence_keyword, _SENTENCE_END.split(lines[start])),
            )
            words = []
            for line in map(_tokenise, lines[start : start + MAX_NOTICE_LINES]):
                words = words + line
                n_known = sum(word in self._idf for word in words)
                if len(words) > min(self._longest, 2 * n_known):
                    break
                yield words

    def _vector(self, counts: Counter) -> tuple[dict, float]:
        weights = {
            term: (1 + math.log(n)) * self._idf.get(term, self._unknown_idf)
            for term, n in counts.items()
        }
        norm = math.hypot(*weights.values())
        return {term: weight / norm for term, weight in weights.items()}, norm


def scan_licences(files: DataFrame, matcher: LicenceMatcher | None = None) -> DataFrame:
    """Return the ``licence`` and its provenance for each row of ``doc_id``, ``path`` and ``text``.

    ``basis`` is ``licence_file`` or ``header`` for a file's own text, ``inherited`` for the nearest
    ancestor folder with a licence file, or ``none``. ``cosine`` is the match similarity, and
    ``declared_in`` is the path of the matched file. An unrecognised licence file still stops the
    ancestor search, so files that inherit from it get a null licence.

    If a folder has several licence files, the best match is used, with ties broken by path. Rows
    with a null path are classified by their own text only, and null or empty text declares no
    licence. Duplicate rows get the same result. Long texts are searched in full, other columns are
    ignored, and empty input returns no rows.
    """
    matcher = matcher or LicenceMatcher()
    match_udf = text_udf(
        lambda texts, flags: list(
            map(matcher.match, as_strings(texts), flags.to_pylist())
        ),
        "struct<licence: string, cosine: double>",
    )
    parts = F.filter(F.split("path", "/"), lambda part: ~part.isin("", "."))
    is_licence_file = F.coalesce(
        F.try_element_at(parts, F.lit(-1)).rlike(LICENCE_FILE_NAME), F.lit(False)
    )
    folders = F.slice(parts, 1, F.greatest(F.size(parts) - 1, F.lit(0)))
    scanned = files.select(
        "doc_id",
        "path",
        F.array_join(folders, "/").alias("folder"),
        is_licence_file.alias("governs"),
        match_udf("text", is_licence_file).alias("own"),
    )
    scanned = materialize_parquet(scanned)

    declares_licence = F.col("governs") | F.col("own.licence").isNotNull()
    direct_match = F.struct("path", "own.licence", "own.cosine")
    resolved_match = F.when(declares_licence, direct_match).otherwise(F.col("above"))
    basis = (
        F.when(F.col("governs"), "licence_file")
        .when(declares_licence, "header")
        .when(F.col("above").isNotNull(), "inherited")
        .otherwise("none")
    )
    return join_lookup(
        scanned, _find_nearest_licence_files(scanned), ["folder"]
    ).select(
        "doc_id",
        "path",
        resolved_match["licence"].alias("licence"),
        resolved_match["cosine"].alias("cosine"),
        basis.alias("basis"),
        resolved_match["path"].alias("declared_in"),
    )


def _find_nearest_licence_files(scanned: DataFrame) -> DataFrame:
    """Return the licence file in each ``folder``, or else in its nearest ancestor, as ``above``."""
    licence_file = F.struct("path", "own.licence", "own.cosine")
    sort_key = F.struct(-F.zeroifnull("own.cosine"), "path", "own.licence")
    folder_licences = scanned.filter("governs").groupBy(
        F.col("folder").alias("ancestor")
    )
    folder_licences = folder_licences.agg(
        F.min_by(licence_file, sort_key).alias("above")
    )

    depths = F.sequence(F.lit(0), F.size(F.split("folder", "/")))
    ancestors = (
        scanned.select("folder")
        .dropna()
        .distinct()
        .select("folder", F.explode(depths).alias("depth"))
        .withColumn("ancestor", F.expr("substring_index(folder, '/', depth)"))
    )
    ancestor_licences = join_lookup(ancestors, folder_licences, ["ancestor"], "inner")
    return ancestor_licences.groupBy("folder").agg(
        F.max_by("above", "depth").alias("above")
    )


def _has_licence_keyword(text: str) -> bool:
    return any(keyword in text for keyword in LICENCE_KEYWORDS)


def _tokenise(text: str) -> list[str]:
    return _TERM.findall(text.lower().replace("licence", "license"))


def _count_terms(words: list[str]) -> Counter:
    return Counter([*words, *zip(words, words[1:])])
