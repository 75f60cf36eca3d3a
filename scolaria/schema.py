"""Column names, sheet headers and table schemas of the student warehouse."""

from __future__ import annotations

# Sheet headers as the workbooks write them, mapped to column names, in sheet order.
HEADER_TO_COLUMN = {
    "Nom": "nom",
    "Prénom": "prenom",
    "Date_Naissance": "date_naissance",
    "Nationalité": "nationalite",
    "École": "ecole",
    "Matière": "matiere",
    "Année": "annee",
    "Projet": "projet",
    "Description_Projet": "description_projet",
    "Publié": "publie",
    "Entreprise": "entreprise",
    "Pays_Entreprise": "pays_entreprise",
    "Date_Embauche": "date_embauche",
    "Stage_Entreprise": "stage_entreprise",
    "Stage_Pays": "stage_pays",
    "Stage_Début": "stage_debut",
    "Stage_Fin": "stage_fin",
}
REQUIRED_HEADERS = tuple(HEADER_TO_COLUMN)

# The 17 record columns in staging-table order.
RECORD_COLUMNS = (
    "nom", "prenom", "date_naissance", "annee", "nationalite", "ecole", "matiere",
    "projet", "description_projet", "publie", "entreprise", "pays_entreprise",
    "date_embauche", "stage_entreprise", "stage_pays", "stage_debut", "stage_fin",
)

# Free-text cells whose white space is normalised.
TEXT_COLUMNS = (
    "nom", "prenom", "nationalite", "ecole", "matiere", "projet", "description_projet",
    "entreprise", "pays_entreprise", "stage_entreprise", "stage_pays",
)
NAME_COLUMNS = ("nom", "prenom")
DATE_COLUMNS = ("date_naissance", "date_embauche", "stage_debut", "stage_fin")
MATCH_KEY = ("key_nom", "key_prenom", "key_naissance", "key_annee")
CLEAN_KEY = ("nom", "prenom", "date_naissance", "annee")

RECORD_DDL = (
    "nom string, prenom string, date_naissance date, annee int, nationalite string, "
    "ecole string, matiere string, projet string, description_projet string, publie boolean, "
    "entreprise string, pays_entreprise string, date_embauche date, stage_entreprise string, "
    "stage_pays string, stage_debut date, stage_fin date"
)

# Staging casts: column -> kind. Text columns keep the trimmed text.
STAGING_TYPES = {
    "date_naissance": "date", "annee": "int", "publie": "boolean",
    "date_embauche": "date", "stage_debut": "date", "stage_fin": "date",
}
# Order in which failing casts are reported.
CAST_CHECK_ORDER = ("date_naissance", "annee", "date_embauche", "stage_debut", "stage_fin")

WAREHOUSE_TABLES = (
    "dimension_employe", "dimension_etudiant", "dimension_ecole", "dimension_projet",
    "dimension_info_stage", "dimension_matiere", "fait_annee",
)
PRIMARY_KEYS = {
    "dimension_employe": "id_employe",
    "dimension_etudiant": "id_etudiant",
    "dimension_ecole": "id_ecole",
    "dimension_projet": "id_projet",
    "dimension_info_stage": "id_stage",
    "dimension_matiere": "id_matiere",
    "fait_annee": "id_template",
}
FLAT_COLUMNS = (
    "id_template", "annee", "nom", "prenom", "date_naissance", "nationalite", "nom_ecole",
    "stage_pays", "stage_entreprise", "stage_debut", "stage_fin", "nom_projet", "description",
    "publier", "matieres",
)
