-- Values whose filing is not in their quarter.
SELECT source_file, adsh, tag, ddate, value, EXISTS (FROM raw_sub o WHERE o.adsh = n.adsh) AS filed_elsewhere
FROM raw_num n ANTI JOIN raw_sub s USING (source_file, adsh)
