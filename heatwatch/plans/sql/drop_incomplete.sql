SELECT * FROM ({star}) s WHERE {complete}
