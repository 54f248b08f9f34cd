"""Parse published blocklists and allowlists, which can have millions of lines, into URL filter rules.

Three formats are supported, and may be mixed in one list::

    spam.example   *.spam.example   https://spam.example/shop/      one domain or URL per line
    0.0.0.0 spam.example more.example                               a hosts file
    ||spam.example^   ||spam.example/shop/   @@||good.example^      an Adblock filter list; ``@@`` always allows

In every format, a rule also matches the subdomains of its host. A line that needs more than a host and a path
prefix (wildcards, a query, a port or filter options) is reported as unsupported, never converted to a broader rule.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from genoledger.llm.url_filter import ALLOW, BLOCK
from genoledger.storage.filesystem import escape_glob

_HOST = r"[\p{L}\p{N}_-]++(?:\.[\p{L}\p{N}_-]++)*+"
_PATH = r"/[^\s?#*^|$]*+"
_COMMENT = r"(?s)\A\x{FEFF}?\s*+(?:[#!\[].*)?|\s#.*"
_ADDRESS = rf"(?i)\A(?:https?://|\*?\.)?({_HOST})\.?({_PATH})?\s*+\z"
_FILTER = rf"\A(?:@@)?\|\|({_HOST})(?:\^|({_PATH}))\s*+\z"
# A hosts file blocks a hostname by mapping it to one of these addresses.
_HOSTS_LINE = rf"\A(?:0\.0\.0\.0|127\.0\.0\.1|::1?)((?:\s++{_HOST})++)\s*+\z"
# Hosts file entries that refer to the local machine.
_LOCAL_HOSTNAMES = (
    "localhost",
    "localhost.localdomain",
    "local",
    "ip6-localhost",
    "ip6-loopback",
    "0.0.0.0",
)


def parse_list(lines: DataFrame, action: str = BLOCK) -> DataFrame:
    """Parse the ``line`` column into rules with ``action``, ``host``, ``path`` and the comment-stripped ``line``.

    An unparseable line gets a null host, so the filter ignores it. Null, empty and comment lines are dropped.
    Duplicate lines produce duplicate rules, other columns are ignored, and empty input returns no rows.
    """
    if action not in (ALLOW, BLOCK):
        raise ValueError(f"the action must be {ALLOW} or {BLOCK}")
    line = F.col("line")
    host, path = (
        F.concat(
            *(F.regexp_extract(line, pattern, group) for pattern in (_ADDRESS, _FILTER))
        )
        for group in (1, 2)
    )
    hostnames = F.regexp_extract_all(
        F.regexp_extract(line, _HOSTS_LINE, 1), F.lit(_HOST), 0
    )
    non_local_hosts = F.filter(hostnames, lambda name: ~name.isin(*_LOCAL_HOSTNAMES))
    hosts = F.when(line.rlike(_HOSTS_LINE), non_local_hosts).otherwise(
        F.array(F.nullif(host, F.lit("")))
    )
    rule_lines = lines.select(
        F.regexp_replace(lines["line"], _COMMENT, "").alias("line")
    ).filter(line != "")
    return rule_lines.select(
        F.when(line.startswith("@@"), ALLOW).otherwise(action).alias("action"),
        F.explode(hosts).alias("host"),
        path.alias("path"),
        "line",
    )


def read_list(spark: SparkSession, path: str, action: str = BLOCK) -> DataFrame:
    """Read a text file, or a directory of text files, and parse it with :func:`parse_list`."""
    return parse_list(spark.read.text(escape_glob(path)).toDF("line"), action)
