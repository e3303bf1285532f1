-- uses: build_adequacy_index
-- A drained stream leaves the same table as the batch job.
SELECT * FROM build_adequacy_index
