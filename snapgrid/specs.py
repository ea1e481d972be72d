"""Declarative table specs: columns, types, required columns, keys and references.

One spec per warehouse table drives conforming, checking, loading and nesting.
Column names and category values are those of the source extracts.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Closed list of procedure natures accepted on a rule (exact text).
NATUREZA_VALUES = (
    "Procedimento",
    "Exame Laboratorial",
    "Exame de Imagem / Diagnóstico",
    "Consulta",
    "Testes Rápidos e POCT",
    "Procedimento Odontológico",
    "Ações Coletivas e Educativas",
    "Ações de Rede e Matriciamento",
    "Acolhimento, Visita e Intervenção Territorial",
    "Materiais e OPMEs",
)

# Closed list of care levels a rule may carry (exact text).
CARE_LEVELS = (
    "APS",
    "ESPECIALIZADA",
    "URGENCIA",
    "HOSPITALAR",
    "APOIO_DIAGNOSTICO",
    "VIGILANCIA",
    "TFD",
    "CONTEXTUAL",
)

# Label of a fact that no cascade step could classify.
UNCLASSIFIED = "NÃO CLASSIFICADO"

# Primary-care team types used when deriving the occupation list.
PRIMARY_CARE_TEAM_TYPES = ("ESF", "ESB", "EAP", "EMULTI", "ECR")


@dataclass(frozen=True)
class ForeignKey:
    columns: tuple[str, ...]
    parent: str
    parent_columns: tuple[str, ...]


@dataclass(frozen=True)
class TableSpec:
    name: str
    source: str
    columns: tuple[tuple[str, str], ...]
    required: tuple[str, ...]
    key: tuple[str, ...]
    foreign_keys: tuple[ForeignKey, ...] = ()
    domains: dict = field(default_factory=dict)
    partition_by: tuple[str, ...] = ()
    private: tuple[str, ...] = ()

    @property
    def column_names(self) -> list[str]:
        return [c for c, _ in self.columns]

    def type_of(self, column: str) -> str:
        return dict(self.columns)[column]


S = "string"

OCCUPATIONS = TableSpec(
    name="occupations",
    source="occupation_catalog",
    columns=(("cod_cbo", S), ("descricao", S)),
    required=("cod_cbo", "descricao"),
    key=("cod_cbo",),
)

PROCEDURES = TableSpec(
    name="procedures",
    source="procedure_catalog",
    columns=(("cod_proced", S), ("descricao", S)),
    required=("cod_proced", "descricao"),
    key=("cod_proced",),
)

SHORT_NAMES = TableSpec(
    name="short_names",
    source="facility_short_names",
    columns=(("cod_cnes", S), ("nome_curto", S), ("nome_oficial", S)),
    required=("cod_cnes", "nome_curto"),
    key=("cod_cnes",),
)

PRIMARY_CARE_OCCUPATIONS = TableSpec(
    name="primary_care_occupations",
    source="aps_occupation_list",
    columns=(("cod_cbo", S), ("descricao", S)),
    required=("cod_cbo",),
    key=("cod_cbo",),
    foreign_keys=(ForeignKey(("cod_cbo",), "occupations", ("cod_cbo",)),),
)

FACILITIES = TableSpec(
    name="facilities",
    source="facility_snapshots",
    columns=(
        ("cod_cnes", S), ("competencia", "date"), ("nome_fantasia", S), ("cnpj", S),
        ("tipo_estabelecimento", S), ("nivel_atencao", S), ("status", S), ("telefone", S),
        ("diretor", S), ("location", S),
    ),
    required=("cod_cnes", "competencia", "nome_fantasia"),
    key=("cod_cnes", "competencia"),
    partition_by=("competencia",),
)

RULES = TableSpec(
    name="rules",
    source="care_rules",
    columns=(
        ("cod_proced", S), ("cod_cbo", S), ("natureza", S), ("especialidade", S),
        ("nivel_atencao", S), ("line_no", "bigint"),
    ),
    required=("cod_proced", "cod_cbo", "natureza", "nivel_atencao"),
    key=("cod_proced", "cod_cbo"),
    foreign_keys=(
        ForeignKey(("cod_proced",), "procedures", ("cod_proced",)),
        ForeignKey(("cod_cbo",), "occupations", ("cod_cbo",)),
    ),
    domains={"natureza": NATUREZA_VALUES, "nivel_atencao": CARE_LEVELS},
)

HOURS_COLUMNS = ("ch_ambulatorial_sus", "ch_hospitalar_sus", "ch_outros")

STAFF = TableSpec(
    name="staff",
    source="staff_links",
    columns=(
        ("cod_cnes", S), ("competencia", "date"), ("profissional_nome", S), ("cns", S),
        ("cod_cbo", S), ("ch_ambulatorial_sus", "int"), ("ch_hospitalar_sus", "int"),
        ("ch_outros", "int"), ("vinculo", S), ("equipe_nome", S), ("equipe_ine", S),
        ("equipe_tipo", S),
    ),
    required=("cod_cnes", "competencia", "profissional_nome", "cns", "cod_cbo"),
    key=("cod_cnes", "cod_cbo", "cns", "competencia"),
    foreign_keys=(
        ForeignKey(("cod_cnes", "competencia"), "facilities", ("cod_cnes", "competencia")),
        ForeignKey(("cod_cbo",), "occupations", ("cod_cbo",)),
    ),
    partition_by=("competencia",),
)

FACT_KEY = ("cod_cnes", "competencia", "cod_proced", "cod_cbo", "situacao")

PRODUCTION = TableSpec(
    name="production",
    source="production_extract",
    columns=(
        ("cod_cnes", S), ("competencia", "date"), ("cod_proced", S), ("cod_cbo", S),
        ("qtd_apresentada", "int"), ("qtd_aprovada", "int"),
        ("val_apresentado", "decimal(12,2)"), ("val_aprovado", "decimal(12,2)"),
        ("situacao", S),
    ),
    required=("cod_cnes", "competencia", "cod_proced", "cod_cbo", "qtd_apresentada", "qtd_aprovada"),
    key=("cod_cnes", "cod_proced", "cod_cbo", "competencia", "situacao"),
    foreign_keys=(
        ForeignKey(("cod_cnes", "competencia"), "facilities", ("cod_cnes", "competencia")),
        ForeignKey(("cod_proced",), "procedures", ("cod_proced",)),
        ForeignKey(("cod_cbo",), "occupations", ("cod_cbo",)),
    ),
    partition_by=("competencia",),
    private=("val_apresentado", "val_aprovado"),
)

# Load order: catalogs first, then the temporal tables that refer to them.
LOAD_ORDER = (
    OCCUPATIONS, PROCEDURES, SHORT_NAMES, PRIMARY_CARE_OCCUPATIONS,
    FACILITIES, RULES, STAFF, PRODUCTION,
)

SPECS = {spec.name: spec for spec in LOAD_ORDER}
