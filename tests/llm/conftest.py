from tests.llm.corpus import documents, no_documents

__all__ = ["documents", "no_documents"]
