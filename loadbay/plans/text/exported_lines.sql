-- Writing and reading leaves every line as it was.
SELECT line FROM text_lines
