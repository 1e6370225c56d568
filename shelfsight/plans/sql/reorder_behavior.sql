{behavior}
SELECT * FROM behavior
