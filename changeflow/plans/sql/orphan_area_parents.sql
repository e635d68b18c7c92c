-- Areas whose parent code names no area code.
SELECT ID, PCODE FROM dim_province d
WHERE PCODE IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM dim_province c WHERE c.CODE = d.PCODE)
