-- uses: catalog_loads
SELECT c.* FROM bronze_catalog c JOIN catalog_loads USING (_loaded_at) WHERE age = 1
