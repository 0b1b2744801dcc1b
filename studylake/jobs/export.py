"""Export of the warehouse tables as one denormalized document per study."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count_if,
    lit,
    sort_array,
    struct,
    when,
)

from studylake.functions.arrays import non_null_elements
from studylake.storage.store import Tables

_LIST_COLUMNS = (
    "conditions",
    "lead_sponsors",
    "collaborators",
    "interventions",
    "countries",
)


def build_study_documents(tables: Tables) -> DataFrame:
    """Build one row per study with sorted arrays of distinct related names and a site count.

    All child rows go through a single aggregation that deduplicates before the shuffle, so memory
    use per study is bounded by the size of its document.
    """
    conditions = tables["study_conditions"].join(tables["conditions"], "condition_id")
    sponsors = tables["study_sponsors"].join(tables["sponsors"], "sponsor_id")
    sites = tables["study_locations"].join(tables["countries"], "country_id", "left")
    role = col("role")
    sponsor_list_name = when(role == "LEAD", "lead_sponsors").when(
        role == "COLLABORATOR", "collaborators"
    )

    def select_entries(df: DataFrame, list_name: Column) -> DataFrame:
        return df.select("nct_id", list_name.alias("list_name"), "name")

    def get_sorted_names(list_name: str) -> Column:
        entries = F.filter("entries", lambda entry: entry["list_name"] == list_name)
        return sort_array(non_null_elements(entries["name"])).alias(list_name)

    entry_dfs = (
        select_entries(conditions, lit("conditions")),
        select_entries(sponsors, sponsor_list_name),
        select_entries(tables["interventions"], lit("interventions")),
        select_entries(sites, lit("countries")),
    )
    n_sites = count_if(col("list_name") == "countries").alias("n_sites")
    distinct_entries = collect_set(struct("list_name", "name")).alias("entries")
    study_aggregates = (
        reduce(DataFrame.union, entry_dfs)
        .groupBy("nct_id")
        .agg(distinct_entries, n_sites)
    )
    return (
        tables["studies"]
        .join(study_aggregates, "nct_id", "left")
        .select(
            "nct_id",
            "brief_title",
            "overall_status",
            *map(get_sorted_names, _LIST_COLUMNS),
            "n_sites"
        )
        .fillna({"n_sites": 0})
    )


def export_documents(tables: Tables, output_dir: str) -> DataFrame:
    """Write the study documents to a new directory as JSON Lines and return the written data."""
    documents = build_study_documents(tables)
    documents.write.json(output_dir, ignoreNullFields=False)
    return documents.sparkSession.read.schema(documents.schema).json(output_dir)
