WITH {flat_variants}
SELECT * FROM flat_variants
