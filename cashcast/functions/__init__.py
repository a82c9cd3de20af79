"""Column expressions: money and date parsing, text cleanup, classification, banding."""
