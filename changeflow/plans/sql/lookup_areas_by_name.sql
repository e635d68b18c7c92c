-- Whole rows of the areas that carry the first name in code-point order.
SELECT ID, NAME, CODE, PCODE, FIELD_KEY, DISTRICT_ID FROM dim_province
WHERE NAME = (SELECT MIN(NAME) FROM dim_province)
