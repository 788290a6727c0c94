"""Reading exports, publishing tables and writing reports."""
