"""Simulate a study's raw lab files, with known genotypes and one causal SNP that increases severity."""

import gzip
import random
from pathlib import Path

from pyspark.sql import SparkSession

from exospark import schemas
from exospark.plans.annotate import AnnotationFiles
from exospark.plans.study import PeopleFiles
from tests.builders import ADAPTER, random_dna, mutate, reverse_complement, table

SNP_POSITIONS = tuple(range(300, 1500, 60))
CAUSAL_POSITION = 600
VCF_HEADER = "##fileformat=VCFv4.2\n#CHROM\tPOS\tID\tREF\tALT\tQUAL\tFILTER\tINFO\n"


class SimulatedStudy:
    """A synthetic study. ``dosages`` holds each sample's true ALT allele count at the 0-based ``SNP_POSITIONS``."""

    def __init__(self, spark: SparkSession, output_dir: Path, n_people: int = 40):
        rng = random.Random(18)
        self.bases = random_dna(rng, 1800)
        self.dosages = {}
        self.fastq = output_dir / "fastq"
        self.fastq.mkdir()
        phenotypes = "FID IID severity sex age\n"
        for sample in (f"P{i:02d}_1" for i in range(n_people)):
            haplotype_snps = [
                [pos for pos in SNP_POSITIONS if rng.random() < 0.4] for _ in range(2)
            ]
            self.dosages[sample] = {
                pos: sum(pos in snps for snps in haplotype_snps)
                for pos in SNP_POSITIONS
            }
            self._sequence(
                sample, [mutate(self.bases, *snps) for snps in haplotype_snps]
            )
            severity = min(
                max(
                    1
                    + self.dosages[sample][CAUSAL_POSITION]
                    + rng.choice([-1, 0, 0, 0, 1]),
                    1,
                ),
                3,
            )
            phenotypes += f"{sample} {sample} {severity} {rng.choice('12')} {rng.randrange(20, 80)}\n"

        def write_file(name: str, content: str) -> str:
            (output_dir / name).write_text(content)
            return str(output_dir / name)

        def write_catalogue_vcf(name: str, variant_id: str) -> str:
            ref = self.bases[CAUSAL_POSITION]
            return write_file(
                name,
                f"{VCF_HEADER}3\t{CAUSAL_POSITION + 1}\t{variant_id}\t{ref}\t{mutate(ref, 0)}\t.\t.\t.\n",
            )

        transcript = {
            "transcript_id": "T1",
            "gene": "MADEUP1",
            "gene_id": "G1",
            "biotype": "protein_coding",
            "contig": "3",
        }
        transcript |= {
            "strand": "+",
            "cds_start": 540,
            "cds_end": 720,
            "exons": [{"exon_start": 500, "exon_end": 800}],
        }
        table(spark, schemas.TRANSCRIPTS, [transcript]).write.parquet(
            str(output_dir / "transcripts")
        )
        self.contaminants = write_file("adapters.fa", f">adapter\n{ADAPTER}\n")
        self.people = PeopleFiles(write_file("phenotypes.txt", phenotypes))
        self.annotation = AnnotationFiles(
            write_catalogue_vcf("population.vcf", "kv1"),
            write_catalogue_vcf("clinical.vcf", "77"),
            str(output_dir / "transcripts"),
            write_file("genome.fa", f">chr3\n{self.bases}\n"),
        )

    def _sequence(self, sample: str, haplotypes: list[str]) -> None:
        """Write paired FASTQs tiling both haplotypes, plus a fragment shorter than a read and a library duplicate."""
        fragments = [
            bases[start : start + 250]
            for haplotype_idx, bases in enumerate(haplotypes)
            for start in range(haplotype_idx, 1550, 40)
        ]
        fragments += [haplotypes[0][5:95], fragments[9]]
        for mate in (1, 2):
            reads = [
                ((fragment if mate == 1 else reverse_complement(fragment)) + ADAPTER)[
                    :105
                ]
                for fragment in fragments
            ]
            records = [
                f"@r{i}/{mate}\n{read}\n+\n{'F' * 102}###\n"
                for i, read in enumerate(reads)
            ]
            content = "".join(records) + f"@damaged/{mate}\nAC\n+\nF\n"
            (self.fastq / f"{sample}_{mate}.fq.gz").write_bytes(
                gzip.compress(content.encode())
            )
