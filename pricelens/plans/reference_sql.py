"""Reference SQL for jobs whose result plain SQL can state.

Each ``sql/<job>.sql`` file states one job's result over the stored tables
(``txn_lines``, ``sku_overrides``, ``elasticity_feed``, ``price_scenarios``)
and over the results of the jobs it builds on, which are referred to by name.
``statement(name)`` inlines those as common table expressions so the text runs
on its own in an embedded SQL engine; the tests compare each job with it.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")

# The jobs each reference statement reads besides the stored tables.
DEPENDS_ON = {
    "ingest_sales_files": [],
    "quarantine_bad_lines": [],
    "prepare_sales": ["ingest_sales_files"],
    "rfm_segments": ["prepare_sales"],
    "top_skus": ["prepare_sales"],
    "daily_demand": ["top_skus"],
    "log_demand": ["daily_demand"],
    "own_price_elasticity": ["log_demand"],
    "own_elasticity_all_skus": ["prepare_sales"],
    "sku_pair_observations": ["log_demand"],
    "customer_categories": ["prepare_sales"],
    "dataset_overview": ["prepare_sales"],
    "null_audit": ["prepare_sales"],
    "sku_description_conflicts": ["ingest_sales_files"],
    "segment_sizes": ["rfm_segments"],
    "rfm_score_distribution": ["rfm_segments"],
    "rfm_heatmap": ["rfm_segments"],
    "segment_profiles": ["rfm_segments"],
    "summary_metrics": ["prepare_sales"],
    "robust_scale": ["rfm_segments"],
    "split_elasticities": [],
    "own_elasticity_class": [],
    "cross_elasticity_class": [],
    "sku_baseline": [],
    "cross_effect_edges": ["sku_baseline"],
    "select_products": [],
    "project_demand": ["cross_effect_edges"],
    "check_price_rules": ["sku_baseline"],
    "elasticity_feed_audit": [],
    "elasticity_histogram": [],
    "cross_elasticity_matrix": [],
    "elasticity_density": [],
    "customer_cohorts": ["prepare_sales"],
    "check_data_readiness": ["prepare_sales"],
}


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def text(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def _ordered_dependencies(name: str, seen: list[str]) -> list[str]:
    for dep in DEPENDS_ON.get(name, []):
        if dep not in seen:
            _ordered_dependencies(dep, seen)
            seen.append(dep)
    return seen


def statement(name: str) -> str:
    """A self-contained statement for ``name`` with its dependencies inlined."""
    deps = _ordered_dependencies(name, [])
    if not deps:
        return text(name)
    ctes = ",\n".join(f"{dep} AS (\n{text(dep)}\n)" for dep in deps)
    return f"WITH {ctes},\n_result AS (\n{text(name)}\n)\nSELECT * FROM _result"
