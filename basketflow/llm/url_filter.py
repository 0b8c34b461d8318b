"""URL filter: explicit rules first, then a classifier on the characters of host and path.

The classifier is a logistic regression on hashed character n-grams, trained on
a small table of labelled URLs. Rules name a host and the start of a path; a
rule also covers the host's subdomains, and the longest one that fits decides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketflow.llm.wordhash import gram_hashes, word_blocks

#: Rule (host/path) and verdict.
URL_RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}

#: Words in the names of unwanted sites (adult, gambling, pills, loans, piracy, spam), in several languages.
UNWANTED_WORDS = """porn porno xxx xvideos sexcam sexchat camgirls escorts hentai nudes milf hotsingles adultdating casino kasino
betting sportsbet poker slots jackpot roulette blackjack apuestas wetten tragamonedas spielautomaten parissportif pillsonline viagra
cialis pharmacheap kamagra steroids paydayloans fastcash quickloan sofortkredit warez crackz keygen nulled torrents piratebay
freeiphone giveaway replicawatch fakerolex seospam backlinks linkfarm adserver adtracker clickads popunder trackpixel getrich
doubler freespins freecoins""".split()
#: Words in the names of ordinary sites, in several languages; some look like unwanted ones.
ORDINARY_WORDS = """news times herald tribune zeitung nachrichten journal monde periodico noticias gazette library bibliothek
bibliotheque biblioteca museum museo musee university universidad universite hochschule college school schule escuela ecole
science physics history geschichte histoire historia weather wetter meteo tiempo recipes kochen cuisine cocina garden jardin
garten travel reisen voyage viajes theatre theater cinema music musik football futbol cycling hiking hospital klinik clinique
pharmacy apotheke council gemeinde mairie ayuntamiento parliament government ministry sussex essex middlesex scunthorpe penistone
analytics analysis classic therapist adidas address adopt tracking slotcars alphabet betterhomes bethlehem cockpit shuttlecock
github gitlab docs wiki forum software developer cloud network photos camera books reading poetry village castle bridge railway
bahn airport harbour energy solar water forest animals birds bank insurance market bakery coffee restaurant hotel architecture
design studio foundation charity church community archive atlas planet thesis author notes example""".split()
#: What either kind of site puts beside such a word.
BESIDE = ("", "my", "the", "best", "free", "online", "live", "world", "24", "club", "city")
ENDINGS = """com org net de fr es it nl eu io co.uk ac.uk gov.uk com.au edu info ch at be pl se ca co.jp com.br mx example.com
example.org example.net""".split()
SUBDOMAINS = ("", "www.", "m.", "blog.", "shop.")
PATHS = ("/", "/en/1024", "/de/77/", "/fr/5310.html", "/es/notes", "/2024/05/article", "")

GRAM_LENGTHS = (3, 4, 5)
FEATURE_BITS = 16


def labelled_urls(forms: int = 24) -> list[tuple[str, str, bool]]:
    """The built-in table: host, path and whether the site is unwanted; ``forms`` hosts for each word.

    Endings, subdomains, paths and the words beside take turns, the same for
    both kinds of sites, so that only the word itself tells them apart.
    """
    table = []
    for i, (word, unwanted) in enumerate([(w, True) for w in UNWANTED_WORDS] + [(w, False) for w in ORDINARY_WORDS]):
        for k in range(forms):
            turn = 7 * i + k
            beside, dash = BESIDE[turn % len(BESIDE)], "-" * (turn % 3 == 0)
            parts = [beside, word] if turn % 2 else [word, beside]
            host = SUBDOMAINS[turn % len(SUBDOMAINS)] + dash.join(filter(None, parts)) + "." + ENDINGS[turn % len(ENDINGS)]
            table.append((host, PATHS[turn % len(PATHS)], unwanted))
    return table


def _features(urls: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Feature number of each n-gram, and the row it belongs to."""
    nothing_between = np.zeros(256, dtype=bool)
    for block in word_blocks(urls, nothing_between):
        owner = np.repeat(np.arange(len(block.text_offsets) - 1), np.diff(block.text_offsets))
        codes = block.data.astype(np.uint64) + np.uint64(1)
        features, rows = [], []
        for n in GRAM_LENGTHS:
            grams = gram_hashes(codes, n)
            own = owner[: len(grams)] == owner[n - 1 :] if len(grams) else np.zeros(0, bool)
            features.append((grams[own] >> np.uint64(64 - FEATURE_BITS)).astype(np.int64))
            rows.append(owner[: len(grams)][own] + block.rows.start)
        yield np.concatenate(features), np.concatenate(rows)


def _unit_scale(rows: np.ndarray, n: int) -> np.ndarray:
    return 1 / np.sqrt(np.maximum(np.bincount(rows, minlength=n), 1))


def train_url_classifier(table: list[tuple[str, str, bool]], steps: int = 300, rate: float = 2.0, decay: float = 1e-4) -> np.ndarray:
    """Weights of the features, the intercept last, by gradient descent on the whole (small) table."""
    urls = pa.array([host + path for host, path, _ in table])
    bad = np.array([b for *_, b in table], dtype=float)
    parts = list(_features(urls))
    features, rows = (np.concatenate([p[i] for p in parts]) for i in (0, 1))
    scale = _unit_scale(rows, len(table))
    weights, intercept = np.zeros(1 << FEATURE_BITS), 0.0
    for _ in range(steps):
        score = np.bincount(rows, weights[features], len(table)) * scale + intercept
        error = 1 / (1 + np.exp(-score)) - bad
        weights -= rate * (np.bincount(features, (error * scale)[rows], len(weights)) / len(table) * 10 + decay * weights)
        intercept -= rate * error.mean()
    return np.append(weights, intercept)


def with_host_and_path(pages: DataFrame, url_col: str = "url") -> DataFrame:
    """``pages`` with ``host`` (A-Z in lower case) and ``path``; both are empty for null and for URLs without ``://``."""
    rest = F.coalesce(F.expr(f"if(instr(`{url_col}`, '://') > 0, substring(`{url_col}`, instr(`{url_col}`, '://') + 3), '')"), F.lit(""))
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), capitals, capitals.lower())
    return pages.withColumns({"host": host, "path": F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)})


def longest_rule(rules: list[str]) -> Column:
    """The longest rule that fits ``host`` and ``path``, or null."""
    fitting = []
    for rule in sorted(rules, key=len, reverse=True):
        host, slash, path = rule.partition("/")
        on_host = (F.col("host") == host) | F.col("host").endswith(f".{host}")
        fitting.append(F.when(on_host & F.col("path").startswith(slash + path), F.lit(rule)))
    return F.coalesce(*fitting, F.lit(None).cast("string"))


def judge_urls(pages: DataFrame, rules: dict[str, str], weights: np.ndarray, id_col: str = "page_id") -> DataFrame:
    """``id_col``, ``host``, ``path``, ``rule`` (null if none fits), ``verdict`` and the classifier's ``score``.

    The score is the chance that the site is unwanted; without a rule, over 0.5
    means block. A URL without host and path is allowed. Repeated pages each
    keep their row; other columns of ``pages`` are ignored.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total = np.zeros(batch.num_rows)
            for features, rows in _features(batch.column(batch.num_columns - 1)):
                total += np.bincount(rows, weights[features], batch.num_rows) * _unit_scale(rows, batch.num_rows)
            chance = 1 / (1 + np.exp(-(total + weights[-1])))
            yield batch.drop_columns(["full"]).append_column("score", pa.array(chance))

    parts = with_host_and_path(pages.select(id_col, "url")).withColumn("rule", longest_rule(list(rules)))
    parts = parts.select(id_col, "host", "path", "rule", F.concat("host", "path").alias("full"))
    schema = f"`{id_col}` {parts.schema[id_col].dataType.simpleString()}, host string, path string, rule string, score double"
    scored = parts.mapInArrow(score, schema)
    ruled = F.coalesce(*(F.when(F.col("rule") == rule, F.lit(verdict)) for rule, verdict in rules.items()), F.lit(None).cast("string"))
    learned = F.when((F.col("score") > 0.5) & (F.concat("host", "path") != ""), "block").otherwise("allow")
    return scored.select(id_col, "host", "path", "rule", F.coalesce(ruled, learned).alias("verdict"), "score")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether to keep each page, by rule or classifier."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    return judge_urls(pages, URL_RULES, train_url_classifier(labelled_urls()))
