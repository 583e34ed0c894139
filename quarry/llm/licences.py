"""Licences of files: notices compared with templates, then inheritance down the directory tree."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.common import saved
from quarry.llm.licence_templates import templates as standard_templates

# File names that hold a directory's licence.
LICENCE_FILE = r"(?i)(^|/)(licen[cs]es?|copying|unlicense)([-_.][^/]*)?$"
# Licence files of these names hold for their directory even if their licence is not recognised; others may be code.
LICENCE_TEXT_FILE = r"(?i)(^|/)(licen[cs]es?|copying|unlicense)([-_][^/.]*)?(\.(txt|md|rst|html?))?$"
# Parts of other files that may be a notice: a template cannot match without one of these words.
NOTICE_LINE = r"(?i)licen[cs]|copyright|permission|redistribut|spdx|\bmpl\b"
LEAST_COSINE = 0.6
# A tag that names the licence by its identifier or an expression of several.  It must start its line or
# comment: a sentence about such tags declares nothing.
IDENTIFIER = r"\(*[a-z0-9]+(?:[-.][a-z0-9]+)*\+?\)*"
DECLARED = rf"(?im)^(?:[^a-z0-9\n]*|[ \t]*(?:dnl|rem)[ \t]+)SPDX-License-Identifier:[ \t]*({IDENTIFIER}(?:[ \t]+(?-i:AND|OR|WITH)[ \t]+{IDENTIFIER})*)"
# Endings that say which versions of a licence hold, and brackets around a whole expression.
VERSIONS = r"(?i)(?:-only|-or-later|\+)(?=[\s)]|$)"
OUTER = r"^\(([^()]*)\)$"
# The start of a comment line, and lines with nothing but such marks.
COMMENT = r"[ \t]*(?:#|//|/\*|\*|--|;|%|!|dnl\b|rem\b)"
BLANK_LINES = r"\n[\s#*/;%!-]*\n"


def _terms(text: str) -> Column:
    return F.filter(F.split(F.lower(F.col(text)), "[^a-z0-9]+"), lambda t: t != "")


def _directory(path: str) -> Column:
    return F.regexp_replace(F.col(path), r"/?[^/]*$", "")


def _spelled(part: Column, names: Column) -> Column:
    name = F.regexp_replace(part, "[()]", "")
    return F.replace(part, name, F.coalesce(names[F.lower(name)], name))


def _headers(text: Column) -> Column:
    """Parts of a file that may hold a notice wrapped over lines: runs of comment lines, block comments and paragraphs."""
    # Each piece is one line and the comment lines after it; the first line goes unless it is a comment too.
    runs = F.transform(F.split(text, rf"(?i)\n(?!{COMMENT})"), lambda piece: F.regexp_replace(piece, rf"(?i)\A(?!{COMMENT})[^\n]*", ""))
    opened = F.transform(F.split(text, r"/\*|<!--"), lambda piece: F.split(piece, r"\*/|-->", 2))
    closed = F.transform(F.filter(opened, lambda piece, i: (i > 0) & (F.size(piece) > 1)), lambda piece: piece[0])
    quoted = F.filter(F.split(text, "\"\"\"|'''"), lambda piece, i: i % 2 == 1)
    return F.concat(runs, closed, quoted, F.split(text, BLANK_LINES))


def template_similarity(notices: DataFrame, templates: Sequence[tuple[str, str]]) -> DataFrame:
    """Best ``licence`` and its ``cosine`` for each distinct ``notice`` that shares a term with a template.

    Texts are sparse vectors of terms, weighted by frequency in the text and
    rarity among the templates, so that a notice's similarity depends on nothing
    else in the scan.  On a tie the first identifier wins.
    """
    spark = notices.sparkSession
    known = spark.createDataFrame([(i, name, text) for i, (name, text) in enumerate(templates)], "template int, licence string, text string")
    texts = notices.select(F.lit(None).cast("int").alias("template"), F.col("notice").alias("text")).distinct()
    both = texts.unionByName(known.select("template", "text")).select("template", F.xxhash64("text").alias("id"), F.explode(_terms("text")).alias("term"))
    counts = saved(both.groupBy("template", "id", "term").count(), "notice_terms")
    using = counts.where("template is not null").groupBy("term").agg(F.count("*").alias("using"))
    # A term that no template has is as rare as one of a single template.
    rarity = F.log(1 + F.lit(len(templates)) / F.coalesce("using", F.lit(1)))
    weighted = counts.join(using, "term", "left").select("template", "id", "term", ((1 + F.log("count")) * rarity).alias("weight"))
    size = F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("size")
    mine = weighted.where("template is null").drop("template")
    theirs = weighted.where("template is not null").select("template", "term", F.col("weight").alias("other"))
    cosine = F.col("product") / (F.col("size") * F.col("other_size"))
    best = F.min(F.struct((-F.round(cosine, 6)).alias("less"), "licence")).alias("best")
    return (
        mine.join(theirs, "term")
        .groupBy("id", "template")
        .agg(F.sum(F.col("weight") * F.col("other")).alias("product"))
        .join(mine.groupBy("id").agg(size), "id")
        .join(theirs.groupBy("template").agg(F.sqrt(F.sum(F.col("other") * F.col("other"))).alias("other_size")), "template")
        .join(known.select("template", "licence"), "template")
        .groupBy("id")
        .agg(best)
        .select("id", "best.licence", (-F.col("best.less")).alias("cosine"))
    )


def file_licences(
    files: DataFrame, path_col: str = "path", text_col: str = "text", templates: Sequence[tuple[str, str]] | None = None, least: float = LEAST_COSINE
) -> DataFrame:
    """The licence of every file and where it was found.

    An SPDX tag at the start of a line or comment names a file's licence, whether
    a template has it or not; an expression of several licences stays whole.
    Otherwise lines, comments and paragraphs that may be a notice are compared,
    and licence files as a whole too; the most similar template counts from a
    cosine of ``least`` on.  A file without a notice takes the licence of the
    nearest directory at or above its own that holds a licence file; of several
    in one directory the most similar counts, then the first path.  If that
    licence is not recognised, the file has none.

    Returns one row per row of ``files``: ``path, licence, cosine, found_in,
    basis``, the basis being ``file``, ``header``, ``directory`` or ``none``.  A null
    text has no notice, and a null path no directory.
    """
    whole = F.coalesce(F.col(path_col).rlike(LICENCE_FILE), F.lit(False))
    text = F.col(text_col)
    known = templates or standard_templates()
    names = F.create_map(*(F.lit(value) for name in sorted({name for name, _ in known}) for value in (name.lower(), name)))
    tag = F.regexp_replace(F.regexp_replace(F.regexp_extract(text, DECLARED, 1), VERSIONS, ""), OUTER, "$1")
    # Identifiers are spelled as the templates spell them.
    spelled = F.transform(F.split(tag, "[ \t]+"), lambda part: _spelled(part, names))
    tag = F.nullif(F.array_join(spelled, " "), F.lit(""))
    parts = F.filter(F.concat(F.split(text, "\n"), _headers(text)), lambda part: part.rlike(NOTICE_LINE))
    notices = F.when(whole, F.concat(F.array(text), parts)).when(text.rlike(NOTICE_LINE), parts)
    holds = whole & F.col(path_col).rlike(LICENCE_TEXT_FILE) & text.rlike(r"\S")
    rows = saved(
        files.select(
            F.monotonically_increasing_id().alias("row"),
            F.col(path_col).alias("path"),
            whole.alias("whole"),
            holds.alias("holds"),
            tag.alias("declared"),
            F.when(tag.isNull(), F.array_distinct(notices)).alias("notices"),
        ),
        "file_notices",
    )
    notices = rows.select("row", F.explode("notices").alias("notice")).where("notice is not null")
    found = saved(template_similarity(notices, known).where(F.col("cosine") >= least), "notice_licences")
    best = F.min(F.struct((-F.col("cosine")).alias("less"), "licence")).alias("best")
    own = notices.select("row", F.xxhash64("notice").alias("id")).join(found, "id").groupBy("row").agg(best)
    marked = saved(
        rows.drop("notices")
        .join(own, "row", "left")
        .withColumn("cosine", F.when(F.col("declared").isNotNull(), F.lit(1.0)).otherwise(-F.col("best.less")))
        .select("row", "path", "whole", "holds", F.coalesce("declared", "best.licence").alias("licence"), "cosine"),
        "file_licences",
    )

    holders = (
        marked.where("whole and (licence is not null or holds)")
        .groupBy(_directory("path").alias("above"))
        .agg(F.min(F.struct(F.coalesce(-F.col("cosine"), F.lit(0.0)).alias("less"), F.col("path").alias("found_in"), "licence")).alias("holder"))
    )
    # Each directory looks up all directories above it once, whatever the number of its files.
    parts = F.split("directory", "/")
    levels = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.struct(n.alias("depth"), F.array_join(F.slice(parts, F.lit(1), n), "/").alias("above")))
    directories = marked.where("licence is null and path is not null").select(_directory("path").alias("directory")).distinct()
    inherited = (
        directories.select("directory", F.explode(levels).alias("level"))
        .select("directory", "level.*")
        .join(holders, "above")
        .groupBy("directory")
        .agg(F.max_by("holder", "depth").alias("holder"))
        .where("holder.licence is not null")
    )
    missing = F.col("licence").isNull()
    return (
        marked.withColumn("directory", F.when(missing, _directory("path")))
        .join(inherited, "directory", "left")
        .select(
            F.col("path").alias(path_col),
            F.coalesce("licence", "holder.licence").alias("licence"),
            F.coalesce("cosine", -F.col("holder.less")).alias("cosine"),
            F.when(~missing, F.col("path")).otherwise(F.col("holder.found_in")).alias("found_in"),
            F.when(~missing, F.when(F.col("whole"), "file").otherwise("header"))
            .otherwise(F.when(F.col("holder").isNotNull(), "directory").otherwise("none"))
            .alias("basis"),
        )
    )
