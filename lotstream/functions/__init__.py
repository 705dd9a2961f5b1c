"""Column expressions: code labels, text rules, dates, repeatable draws and renaming."""
