"""A made-up data folder of a few rows per table, for tests that load a whole warehouse."""

from __future__ import annotations

import datetime as dt

from snapgrid.session import scratch_path


def day(month: int) -> dt.date:
    return dt.date(2024, month, 1)


LINE = "source_file string, line_no bigint, "
SCHEMAS = {
    "occupation_catalog": "cod_cbo string, descricao string",
    "procedure_catalog": "cod_proced string, descricao string",
    "aps_occupation_list": "cod_cbo string, descricao string",
    "facility_short_names": "cod_cnes string, nome_curto string, nome_oficial string",
    "care_rules": "line_no bigint, cod_proced string, cod_cbo string, natureza string, especialidade string, nivel_atencao string",
    "facility_snapshots": "cod_cnes string, competencia date, nome_fantasia string, cnpj string, tipo_estabelecimento string, "
                          "nivel_atencao string, status string, telefone string, diretor string, location string",
    "staff_links": LINE + "cod_cnes string, competencia date, profissional_nome string, cns string, cod_cbo string, "
                   "ch_ambulatorial_sus string, ch_hospitalar_sus string, ch_outros string, vinculo string, equipe_nome string, "
                   "equipe_ine string, equipe_tipo string",
    "production_extract": LINE + "cod_cnes string, competencia date, cod_proced string, cod_cbo string, qtd_apresentada int, "
                          "qtd_aprovada int, val_apresentado decimal(12,2), val_aprovado decimal(12,2), situacao string",
    "production_report_rows": LINE + "cnes string, competencia string, procedimento string, cbo string, qtd_apresentada string, "
                              "qtd_aprovada string, val_apresentado string, val_aprovado string, situacao string",
}


def snapshot(code: str, month: int, name: str | None = "Clinic", level: str = "01 ATENCAO BASICA") -> tuple:
    return (code, day(month), name, None, "CLINIC", level, "ATIVO", None, None, None)


def fact(line: int, code: str, month: int, procedure: str = "p1", occupation: str | None = "doc", claimed: int = 5,
         approved: int = 5, reason: str | None = None, file: str = "batch_2024-01.csv") -> tuple:
    return (file, line, code, day(month), procedure, occupation, claimed, approved, None, None, reason)


def staff(line: int, code: str, month: int, person: str = "1", occupation: str = "doc", hours: str | None = "40h", team: str | None = None) -> tuple:
    return ("staff_2024-01.csv", line, code, day(month), "Name", person, occupation, hours, None, None, None, None, team, None)


def report(file: str, line: int, code: str, month: str, procedure: str, occupation: str = "doc", claimed: str | None = "1.000",
           approved: str | None = "900", reason: str | None = None) -> tuple:
    return (file, line, code, month, procedure, occupation, claimed, approved, "1,50", None, reason)


DEFAULTS = {
    "occupation_catalog": [("doc", "Doctor"), ("nurse", "Nurse")],
    "procedure_catalog": [("111111111", "Visit"), ("p1", "Exam")],
    "aps_occupation_list": [("nurse", None)],
    "facility_short_names": [("A", "Short A", None)],
    "care_rules": [(1, "111111111", "doc", "Consulta", None, "CONTEXTUAL")],
    "facility_snapshots": [snapshot("A", 1), snapshot("A", 3), snapshot("B", 3)],
    "staff_links": [staff(1, "A", 1)],
    "production_extract": [fact(1, "A", 1), fact(2, "A", 3, "111111111", claimed=7)],
    "production_report_rows": [],
}


def data_folder(spark, **tables) -> str:
    """Write the tables, the given rows in place of the default ones, and return the folder."""
    folder = scratch_path(spark, "small-tables")
    for name, schema in SCHEMAS.items():
        spark.createDataFrame(tables.get(name, DEFAULTS[name]), schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder
