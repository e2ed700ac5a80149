"""The ``cantons`` reference table for Switzerland."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rentlens.sources.tables import SCHEMAS, literal_table

# The cantons in their official order, which is also the crawl order: code, name in the GDP statistics, name in search
# URLs, and capital as English-language listings spell it.
_CANTONS = (
    ("ZH", "Zurich", "zurich", "Zürich"),
    ("BE", "Berne", "berne", "Bern"),
    ("LU", "Lucerne", "lucerne", "Luzern"),
    ("UR", "Uri", "uri", "Altdorf"),
    ("SZ", "Schwyz", "schwyz", "Schwyz"),
    ("OW", "Obwalden", "obwald", "Sarnen"),
    ("NW", "Nidwalden", "nidwald", "Stans"),
    ("GL", "Glarus", "glaris", "Glarus"),
    ("ZG", "Zug", "zoug", "Zug"),
    ("FR", "Fribourg", "fribourg", "Fribourg"),
    ("SO", "Solothurn", "soleure", "Solothurn"),
    ("BS", "Basel-Stadt", "bale-ville", "Basel"),
    ("BL", "Basel-Landschaft", "bale-campagne", "Liestal"),
    ("SH", "Schaffhausen", "schaffhouse", "Schaffhausen"),
    ("AR", "Appenzell A. Rh.", "appenzell-rhodes-exterieures", "Herisau"),
    ("AI", "Appenzell I. Rh.", "appenzell-rhodes-interieures", "Appenzell"),
    ("SG", "St. Gallen", "st-gall", "St. Gallen"),
    ("GR", "Graubünden", "grisons", "Chur"),
    ("AG", "Aargau", "argovie", "Aarau"),
    ("TG", "Thurgau", "thurgovie", "Frauenfeld"),
    ("TI", "Ticino", "tessin", "Bellinzona"),
    ("VD", "Vaud", "vaud", "Lausanne"),
    ("VS", "Valais", "valais", "Sion"),
    ("NE", "Neuchâtel", "neuchatel", "Neuchâtel"),
    ("GE", "Geneva", "geneva", "Geneva"),
    ("JU", "Jura", "jura", "Delémont"),
)


def swiss_cantons(spark: SparkSession) -> DataFrame:
    """Return the 26 Swiss cantons as a DataFrame."""
    return literal_table(
        spark,
        [(*canton, order) for order, canton in enumerate(_CANTONS, 1)],
        SCHEMAS["cantons"],
    )
