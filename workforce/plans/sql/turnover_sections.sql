-- Distinct sections, null included.
SELECT DISTINCT section FROM employment_spells
