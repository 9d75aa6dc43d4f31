"""The jobs as functions of DataFrames: grid steps, distance joins, contacts, exposure, audits, validation, clusters."""
