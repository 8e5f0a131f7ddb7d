"""The jobs: music star and reports, session query tables, travel model and reports.

``sql/NAME.sql`` holds, for many jobs, a plain SQL statement of the same result over
the raw input tables (DuckDB dialect). Jobs that write tables and return one of them
share the statement of the table they return. Tests run both and compare them.
"""

from __future__ import annotations

from importlib import resources

# Jobs whose returned rows are, by definition, another job's result.
SAME_RESULT = {
    "row_star_load": "songplays_lookup",
    "songplay_ids_append": "songplays_lookup",
    "warehouse_star_load": "songplays_all_pages",
    "colocated_star_layout": "songplays_all_pages",
    "travel_model_build": "tourist_entries",
    "users_upsert_level": "dim_users_latest",
    "star_export_database": "dim_users_latest",
    "dimension_mode_load": "dim_users_distinct",
    "stage_json_by_name": "stage_log_typed",
    "stage_json_by_paths": "stage_log_typed",
    "stage_templated_path": "stage_log_day_slice",
    "scan_csv": "port_codes_text",
    "extract_code_labels": "code_label_lookup",
    "write_parquet": "tourist_entries",
    "jdbc_table_io": "dim_users_latest",
    "insert_select": "songplays_all_pages",
    "load_fact": "hourly_star_refresh",
    "load_dimension": "dim_users_distinct",
    "insert_ignore": "songs_insert_ignore",
    "upsert_columns": "dim_users_latest",
    "sequence_key": "songplays_lookup",
    "hash_key": "songplays_hashed",
    "colocate_tables": "songplays_all_pages",
    "enforce_constraints": "log_constraint_quarantine",
    "music_pipeline": "hourly_star_refresh",
    "travel_pipeline": "tourist_entries",
}


def reference_sql_names() -> list[str]:
    """Names of the jobs that have a reference SQL statement, shared ones included."""
    folder = resources.files(__name__).joinpath("sql")
    own = [p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql")]
    return sorted(set(own) | set(SAME_RESULT))


def reference_sql(name: str) -> str:
    """The reference SQL statement of job ``name``."""
    name = SAME_RESULT.get(name, name)
    return resources.files(__name__).joinpath("sql", f"{name}.sql").read_text()
