SELECT row_id, record_id, nullif(lab, '') AS lab, nullif(compound_name, '') AS compound_name,
    nullif(smiles, '') AS smiles, CASE WHEN isfinite(solubility) THEN solubility END AS solubility, revised_at
FROM wide_compounds
