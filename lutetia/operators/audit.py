"""Input-file audits and constraint checks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Fields every yearly sales file must carry.
REQUIRED_SALES_FIELDS = [
    "id_mutation", "date_mutation", "nature_mutation", "valeur_fonciere", "code_departement", "code_postal",
    "type_local", "surface_reelle_bati", "nombre_pieces_principales", "longitude", "latitude",
]


def audit_sales_files(raw: DataFrame, file_col: str = "source_file",
                      required: list[str] = REQUIRED_SALES_FIELDS) -> DataFrame:
    """Per file: lines, required fields null on every line, a status, and the overall status."""
    per_file = raw.groupBy(file_col).agg(
        F.count(F.lit(1)).alias("lines"),
        *[F.count(F.col(c)).alias(f"_f_{c}") if c in raw.columns else F.lit(0).alias(f"_f_{c}") for c in required])
    missing = F.array_sort(F.array_compact(F.array(*[F.when(F.col(f"_f_{c}") == 0, F.lit(c)) for c in required])))
    status = F.when((F.col("lines") > 0) & (F.size("missing_fields") == 0), F.lit("ok")).otherwise(F.lit("error"))
    report = per_file.select(F.col(file_col).alias("source_file"), "lines", missing.alias("missing_fields")) \
        .withColumn("status", status)
    overall = report.agg(F.when(F.bool_and(F.col("status") == "ok"), F.lit("ok")).otherwise(F.lit("error"))
                         .alias("overall_status"))
    return report.crossJoin(overall).orderBy("source_file")


AUDIT_SALES_FILES_SQL = """
with f as (
  select source_file, count(*) as lines,
    list_sort(list_filter([
      case when count(id_mutation) = 0 then 'id_mutation' end,
      case when count(date_mutation) = 0 then 'date_mutation' end,
      case when count(nature_mutation) = 0 then 'nature_mutation' end,
      case when count(valeur_fonciere) = 0 then 'valeur_fonciere' end,
      case when count(code_departement) = 0 then 'code_departement' end,
      case when count(code_postal) = 0 then 'code_postal' end,
      case when count(type_local) = 0 then 'type_local' end,
      case when count(surface_reelle_bati) = 0 then 'surface_reelle_bati' end,
      case when count(nombre_pieces_principales) = 0 then 'nombre_pieces_principales' end,
      case when count(longitude) = 0 then 'longitude' end,
      case when count(latitude) = 0 then 'latitude' end], lambda x: x is not null)) as missing_fields
  from dvf_raw group by source_file),
s as (select *, case when lines > 0 and len(missing_fields) = 0 then 'ok' else 'error' end as status from f)
select *, case when bool_and(status = 'ok') over () then 'ok' else 'error' end as overall_status from s
order by source_file
"""


def _dup_count(df: DataFrame, key: Column) -> DataFrame:
    """Rows whose key occurs more than once (null keys are not duplicates)."""
    counts = df.where(key.isNotNull()).groupBy(key.alias("_k")).agg(F.count(F.lit(1)).alias("_n"))
    return counts.agg(F.coalesce(F.sum(F.when(F.col("_n") > 1, F.col("_n"))), F.lit(0)).cast("long").alias("v"))


def check_constraints(users: DataFrame, predictions: DataFrame, addresses: DataFrame) -> DataFrame:
    """Violations of the declared constraints of the account and history tables; all 15 rules listed."""
    u = users.agg(
        F.count_if(F.col("email").isNull() | (F.btrim("email") == "")).alias("email_not_blank"),
        F.count_if(~F.coalesce(F.col("role").isin("user", "admin", "super_admin"), F.lit(False))).alias("role_valid"))
    u_email = _dup_count(users, F.lower("email")).withColumnRenamed("v", "email_unique")
    u_id = _dup_count(users, F.col("user_id")).withColumnRenamed("v", "id_unique")
    known = users.select(F.col("user_id").alias("_uid")).distinct()

    def orphans(df: DataFrame) -> DataFrame:
        return df.join(known, df["user_id"] == known["_uid"], "left_anti").agg(
            F.count(F.lit(1)).alias("user_exists"))

    p = predictions.agg(
        F.count_if(~F.coalesce(F.col("surface") > 0, F.lit(False))).alias("surface_positive"),
        F.count_if(~F.coalesce(F.col("nb_pieces") > 0, F.lit(False))).alias("rooms_positive"),
        F.count_if(~F.coalesce(F.col("arrondissement").between(1, 20), F.lit(False))).alias("district_range"),
        F.count_if(~F.coalesce(F.col("predicted_price") >= 0, F.lit(False))).alias("price_not_negative"))
    p_id = _dup_count(predictions, F.col("id")).withColumnRenamed("v", "id_unique")
    a = addresses.agg(
        F.count_if(F.col("address").isNull() | (F.btrim("address") == "")).alias("address_not_blank"),
        F.count_if(~F.coalesce(F.col("latitude").between(-90, 90), F.lit(False))).alias("latitude_range"),
        F.count_if(~F.coalesce(F.col("longitude").between(-180, 180), F.lit(False))).alias("longitude_range"))
    a_id = _dup_count(addresses, F.col("id")).withColumnRenamed("v", "id_unique")

    def long(wide: DataFrame, table: str, order: list[str]) -> DataFrame:
        return wide.select(F.explode(F.array(*[
            F.struct(F.lit(table).alias("table_name"), F.lit(r).alias("rule"), F.col(r).cast("long").alias("violations"))
            for r in order])).alias("x")).select("x.*")

    users_w = u.crossJoin(u_email).crossJoin(u_id)
    preds_w = p_id.crossJoin(orphans(predictions)).crossJoin(p)
    addr_w = a_id.crossJoin(orphans(addresses)).crossJoin(a)
    return (long(users_w, "app_users", ["email_not_blank", "email_unique", "role_valid", "id_unique"])
            .unionByName(long(preds_w, "prediction_log", ["id_unique", "user_exists", "surface_positive",
                                                          "rooms_positive", "district_range", "price_not_negative"]))
            .unionByName(long(addr_w, "address_log", ["id_unique", "user_exists", "address_not_blank",
                                                      "latitude_range", "longitude_range"])))
