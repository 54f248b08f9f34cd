"""DuckDB reference SQL for validating query results on datasets that fit on one machine.

Each ``sql/<name>.sql`` file is stored next to the code it validates. A file can select from any other file by name,
call one of the macros below with ``@macro(column)``, and override one statement with another using a
``-- replaced := replacement`` line.
"""

from __future__ import annotations

import re
from pathlib import Path

from genoledger.functions.cells import MISSING_TOKENS

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}

_IS_NUMBER = (
    r"regexp_full_match(§, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]{1,2})?')"
)
_LOCATION_COLUMNS = ("run_id", "grp", "folder", "file_name", "line_no", "modified_at")

# § is the placeholder for the macro argument.
_SQL_MACROS = {
    "lines": f"""(SELECT COLUMNS(lambda name: name IN {_LOCATION_COLUMNS}),
        list_filter([COLUMNS(lambda name: name NOT IN {_LOCATION_COLUMNS})], lambda cell: cell NOT IN {MISSING_TOKENS})[1]
        FROM §)""",
    "number": f"(CASE WHEN {_IS_NUMBER} THEN CAST(§ AS DOUBLE) END)",
    "billionths": f"(CASE WHEN {_IS_NUMBER} THEN CAST(CAST(§ AS DECIMAL(28, 9)) * 1000000000 AS HUGEINT) END)",
    "date": """CAST(CASE
        WHEN regexp_full_match(§, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(§, '%Y-%m-%d')
        WHEN regexp_full_match(§, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(§, '%m/%d/%Y') END AS DATE)""",
    "core_id": "IF(contains(§, '_'), regexp_replace(substr(§, strpos(§, '_') + 1), '_[^_]*$', ''), NULL)",
    "sheet_id": "regexp_replace(§, '[^A-Za-z0-9_]', '', 'g')",
    "value": "string_agg(attr_val, ',' ORDER BY attr_val) FILTER (attr_id IN (§))",
    "record_order": """aa_deletions, aa_substitutions, ambiguity_score, average_depth, cgs_number, clade, coverage,
        deletions, genbank_reference_file, indels, insertions, lineage, mut_nsyn, mut_syn, mutations,
        pangolearn_version, pangolin_version, private_mutations, qc_score, raw_reads, run_input, sample_id,
        scorpio_call, scorpio_support, subclonal, substitutions, total_aa_substitutions, total_substitutions""",
}


def has_crosscheck(name: str) -> bool:
    """Return whether query ``name`` has reference SQL. Models, estimates and file readers are validated separately."""
    return name in _SQL_FILES


def crosscheck_sql(name: str) -> str:
    """Build a self-contained SQL statement for query ``name`` that reads from views named after the tables."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = _SQL_FILES[cte_name].read_text(encoding="utf-8")
        for replaced, source in re.findall(r"^-- (\w+) := (\w+)$", sql, re.MULTILINE):
            add_cte(source)
            ctes[replaced] = f"SELECT * FROM {source}"
        for source in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql):
            if source in _SQL_FILES and source not in ctes:
                add_cte(source)
        ctes[cte_name] = re.sub(
            r"@(\w+)\(([^()]*)\)",
            lambda match: _SQL_MACROS[match[1]].replace("§", match[2]),
            sql,
        )

    add_cte(name)
    return (
        "WITH "
        + ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
        + f"\nSELECT * FROM {name}"
    )
