from remanso.llm.cli import main

main()
