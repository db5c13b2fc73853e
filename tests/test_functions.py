import pytest
from pyspark.sql import functions as F

from railyard.functions.text import clean_column_name, fold_accents, reduce_stop_name, slugify, title_case
from railyard.functions.values import (agency_lang, arrival_hour, geo_rank, mode_category, mode_priority,
                                       plain_number, region_code, report_date, short_id)
from railyard.operators.network import is_peak


def apply(spark, fn, values, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_reduce_stop_name(spark):
    values = ["Boulevard Sainte-Thérèse 2", "Gare de l'Est", "RER A", "Départ 12", "Sacré-Cœur", None, "",
              "GARE DE SAINT-DENIS", "avenue de l'église", "Av. Eglise", "Chemin du Moulin", "Route d'Est"]
    assert apply(spark, reduce_stop_name, values) == [
        "bd ste therese", "gare est", "rer a", "départ 12", "sacre cœur", None, "", "gare st denis",
        "av eglise", "av eglise", "ch moulin", "rte est"]


def test_accents_fold_in_plain_and_other_text(spark):
    assert apply(spark, fold_accents, ["Évry", "e\u0301té", "ﬁn ½", "Łódź", "駅 é", "plain", None]) == [
        "Evry", "ete", "fin 1⁄2", "Łodz", "駅 e", "plain", None]


def test_peak_test_works_out_the_hour_once(spark, capsys):
    calls = spark.createDataFrame([("0", "0", t) for t in ("07:10:00", " 8:59", "+7:00:00", "٠٧:00", "25:10:00", "7h30", "09:00:00")],
                                  "pickup_type string, drop_off_type string, arrival_time string")
    peak = calls.where(is_peak(7, 8))
    assert [r.arrival_time for r in peak.collect()] == ["07:10:00", " 8:59"]
    peak.explain()
    assert capsys.readouterr().out.count("RLIKE") == 1


def test_slug_keeps_letters_only(spark):
    assert apply(spark, slugify, ["Quai 1", "Quai 2", "  A_B--c  "]) == ["quai", "quai", "a b c"]


def test_title_case(spark):
    assert apply(spark, title_case, [" saint-denis l'église 2e ", "GARE DE SAINT-DENIS", "quai  2"]) == [
        "Saint-Denis L'Église 2e", "Gare De Saint-Denis", "Quai  2"]


def test_clean_column_name(spark):
    values = [" Stop ID ", "Libellé (arrêt)", "...", "Stop_ID", '"stop_id"', "AGENCY_NAME"]
    assert apply(spark, clean_column_name, values) == [
        "stop_id", "libelle_arret", "col", "stop_id", "stop_id", "agency_name"]


def test_mode_category_and_priority(spark):
    codes = [" 3 ", "716", "717", "03", "405", "12", None, "0", "100", "1702", "99"]
    assert apply(spark, mode_category, codes) == [
        "bus", "bus", "non renseigné", "non renseigné", "métro", "autres", "non renseigné", "tramway",
        "train", "autres", "non renseigné"]
    labels = ["train", "métro", "tramway", "bus", "bus TAD", "train TAD", "autres", None]
    assert apply(spark, mode_priority, labels) == [1, 2, 3, 4, 4, 999, 999, 999]


def test_arrival_hour(spark):
    assert apply(spark, arrival_hour, ["7:30:00", "25:10:00", "abc", None, "7h30", " 08:00:00", "7.6"]) == [
        7, 25, None, None, None, 8, None]


def test_plain_number(spark):
    assert apply(spark, plain_number, ["48.85", "48,85", "NaN", "", None, " 2.5 ", "0.0", "-1", "1e3"]) == [
        48.85, None, None, None, None, 2.5, 0.0, -1.0, None]


def test_report_date(spark):
    assert apply(spark, report_date, ["20260601", "20260230", "2026-01-01", None]) == [
        "01/06/2026", None, None, None]


def test_region_code(spark):
    titles = ["Agrégat des réseaux interurbains des Pays de la Loire", "Agrégat du Grand Est",
              "Agrégat d'Auvergne-Rhône-Alpes", "Agrégat des Pays de la Loire", None, "Agrégat Bretagne"]
    assert apply(spark, region_code, titles) == ["52", "44", "84", None, None, None]


def test_geo_rank(spark):
    assert apply(spark, geo_rank, ["commune", "epci", "departement", "region", "pays", "x", None]) == [
        0, 1, 2, 3, 4, 99, 99]


def test_agency_lang(spark):
    assert apply(spark, agency_lang, ["fr", "FR", "fr-FR", "FR-FR", "en", "", None]) == [
        "FR", "FR", "FR", "FR", "EN", None, None]


@pytest.mark.parametrize("pid,expected", [("1_Area:10", "10"), ("1_M", "1_M"), ("1_Opéra", "1_Opéra"),
                                          ("1_a:", "fallback")])
def test_short_id(spark, pid, expected):
    df = spark.createDataFrame([(pid,)], "p string")
    assert df.select(short_id(F.col("p"), F.lit("fallback"))).first()[0] == expected
