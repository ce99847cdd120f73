"""Small hand-built inputs for tests; every value is made up for the test."""

from __future__ import annotations

from sellthrough.schema import DIMENSIONS, MEASURES, SHEET_ROW_SCHEMA

BASE = {
    "OFICINA_VENTAS": "Ofic. Centro", "TIPOLOGIA": "Tienda", "NIF": "900100200",
    "AGRUPA_CLIENTES": "Agentes", "FORMATO": "Agente", "COD_CLIENTE": "100",
    "NOM_CLIENTE": "UNO SAS", "SECTOR": "Galletería", "SECTOR_CLAVE": "01",
    "CATEGORIA": "Galletería Premium", "CATEGORIA_CLAVE": "0101", "SUB_CATEGORIA": "Premium",
    "SUB_CATEGORIA_CLAVE": "010101", "LINEA": "Línea Oro", "LINEA_CLAVE": "L01",
    "MARCA": "Gricel", "MARCA_CLAVE": "100000", "MES": "ENE",
}


def sheet_row(source: str, sheet: str, **values):
    dims = {**BASE, **{k: v for k, v in values.items() if k in DIMENSIONS}}
    meas = {m: 0.0 for m in MEASURES}
    meas.update({k: v for k, v in values.items() if k in MEASURES})
    return tuple([source, sheet] + [dims[d] for d in DIMENSIONS] + [meas[m] for m in MEASURES])


def sheet_rows(spark, rows):
    return spark.createDataFrame(rows, SHEET_ROW_SCHEMA)


def lookup(spark, rows=None):
    rows = rows or [
        ("Tienda", "Tradicional", "Tiendas"),
        ("Panadería", "Tradicional", "Panaderías"),
        ("Auto-servicio", "Moderno", "Autoservicios"),
        ("Agente Comercial", "Indirecto", "Agentes"),
    ]
    return spark.createDataFrame(rows, "TIPOLOGIA string, CANAL string, SUB_CANAL string")


def remaps(spark, rows):
    return spark.createDataFrame(rows, "column_name string, old_value string, new_value string")


def golden_rows(spark, source="wb1.xlsx"):
    """The worked example: one workbook exercising every allocation edge case."""
    buy = "AC - Compras"
    street = "AC - Calle"
    rows = [
        sheet_row(source, buy, COD_CLIENTE="100", NOM_CLIENTE="UNO S.A.S.", VENTA_NETA_COP=120.0, VENTA_NETA_KG=8.0, DCTOS_ACT=6.0),
        sheet_row(source, buy, COD_CLIENTE="101", NOM_CLIENTE="VIEJO S.A.S.", VENTA_NETA_COP=80.0, VENTA_NETA_KG=4.0, DCTOS_ACT=4.0),
        sheet_row(source, buy, COD_CLIENTE="200", NOM_CLIENTE="DOS SAS", VENTA_NETA_COP=50.0, VENTA_NETA_KG=10.0, DCTOS_ACT=5.0),
        sheet_row(source, buy, COD_CLIENTE="300", NOM_CLIENTE="TRES SAS", VENTA_NETA_COP=60.0, VENTA_NETA_KG=6.0, DCTOS_ACT=3.0),
        sheet_row(source, buy, COD_CLIENTE="301", NOM_CLIENTE="OTRO SAS", VENTA_NETA_COP=40.0, VENTA_NETA_KG=2.0, DCTOS_ACT=1.0),
        sheet_row(source, buy, COD_CLIENTE="400", NOM_CLIENTE="CUATRO SAS", VENTA_NETA_COP=100.0, VENTA_NETA_KG=8.0, DCTOS_ACT=0.0),
        sheet_row(source, buy, COD_CLIENTE="500", NOM_CLIENTE="CINCO SAS", VENTA_NETA_COP=70.0, VENTA_NETA_KG=7.0, DCTOS_ACT=2.0),
        sheet_row(source, street, COD_CLIENTE="100", TIPOLOGIA="Tienda", VENTA_NETA_COP=30.0, VENTA_NETA_KG=1.0, DCTOS_ACT=9.0),
        sheet_row(source, street, COD_CLIENTE="100", TIPOLOGIA="Panadería", VENTA_NETA_COP=10.0, VENTA_NETA_KG=3.0, DCTOS_ACT=9.0),
        sheet_row(source, street, COD_CLIENTE="200", TIPOLOGIA="Tienda", VENTA_NETA_COP=0.0, VENTA_NETA_KG=5.0, DCTOS_ACT=9.0),
        sheet_row(source, street, COD_CLIENTE="300", TIPOLOGIA="Tienda", VENTA_NETA_COP=20.0, VENTA_NETA_KG=2.0, DCTOS_ACT=9.0),
        sheet_row(source, street, COD_CLIENTE="400", TIPOLOGIA="Tienda", VENTA_NETA_COP=15.0, VENTA_NETA_KG=None, DCTOS_ACT=9.0),
        sheet_row(source, street, COD_CLIENTE="400", TIPOLOGIA="Kiosco", VENTA_NETA_COP=-5.0, VENTA_NETA_KG=4.0, DCTOS_ACT=9.0),
        sheet_row(source, street, COD_CLIENTE="600", TIPOLOGIA="Tienda", VENTA_NETA_COP=7.0, VENTA_NETA_KG=1.0, DCTOS_ACT=9.0),
    ]
    for sheet in ("Sin GC y AC", "Digital", "GC"):
        rows.append(sheet_row(source, sheet, COD_CLIENTE="9001", TIPOLOGIA="Tienda", FORMATO="Híper",
                              VENTA_NETA_COP=11.0))
    return sheet_rows(spark, rows)


def golden_remaps(spark):
    return remaps(spark, [
        ("COD_CLIENTE", "101", "100"),
        ("COD_CLIENTE", "301", "300"),
        ("NOM_CLIENTE", "VIEJO SAS", "UNO SAS"),
    ])
