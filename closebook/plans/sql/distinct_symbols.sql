SELECT DISTINCT symbol FROM $staged_versions
